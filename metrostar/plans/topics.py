"""The two fact topics: which indicators they load and how cells become
integers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from metrostar.functions.cells import labour_value, tourism_value


@dataclass(frozen=True)
class Topic:
    """One fact table built from one wide matrix.

    ``measures`` maps indicator codes to fact columns in output order; the
    first is the anchor whose catalog key becomes ``index_variable``.
    ``drop_bad_indicator`` removes rows whose indicator code holds ``:``.
    """

    name: str
    table: str
    matrix: str
    measures: dict[str, str]
    drop_bad_indicator: bool

    @property
    def anchor(self) -> str:
        return next(iter(self.measures))

    @property
    def columns(self) -> list[str]:
        return list(self.measures.values())

    def value(self, digits: Column) -> Column:
        """The integer a digit string gives under this topic's rule."""
        return tourism_value(digits) if self.name == "tourism" else labour_value(digits)


# Indicator code -> fact column, as loaded by the warehouse.
TOURISM = Topic(
    name="tourism",
    table="tourism_facts",
    matrix="tourism_matrix",
    measures={
        "CR1003I": "cinema_seats",
        "CR2010I": "beds",
        "CR2011I": "nights",
    },
    drop_bad_indicator=False,
)

LABOUR = Topic(
    name="labour",
    table="labour_facts",
    matrix="labour_matrix",
    measures={
        "EC1001I": "activity_rate",
        "EC1002I": "activity_rate_male",
        "EC1003I": "activity_rate_female",
        "EC1020I": "unem_rate",
        "EC1011I": "unem_rate_male",
        "EC1012I": "unem_rate_female",
        "EC2008I": "empl_agriculture",
        "EC2009I": "empl_industry",
        "EC2022I": "empl_construction",
    },
    drop_bad_indicator=True,
)

TOPICS = {"tourism": TOURISM, "labour": LABOUR}


def topic_for(name_or_table: str) -> Topic:
    """The topic of a name or fact-table name; any name other than tourism
    selects labour, as the dashboard does."""
    if name_or_table in ("tourism", "tourism_facts"):
        return TOURISM
    return LABOUR
