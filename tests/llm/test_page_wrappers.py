"""Pages and their texts are made up for the tests."""

from metrostar.llm.page_wrappers import extract_main_text, main_container, main_text, merge_wrappers, page_nodes


def _page(number: int, paragraphs: int, body: str = "div class=content") -> str:
    tag = body.split()[0]
    text = "".join(f"<p>Paragraph {k} of   page&nbsp;{number} &amp; more <b>text</b>.<br>Next line" for k in range(paragraphs))
    return (
        f"<html><head><title>T{number}</title><script>if (a<b) x='</p>'</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
        f"<div id=sidebar>Links {number}</div><!-- note {number} --><{body}><h1>Page {number}</h1>{text}"
        f"<form>Name <input name=n></form><div class='user-comments'>Comment {number} by a reader</div></{tag}><footer>(c) {number}</footer></body></html>"
    )


def _expected(number: int, paragraphs: int) -> str:
    return "\n".join([f"Page {number}", *(f"Paragraph {k} of page {number} & more text. Next line" for k in range(paragraphs))])


def test_wrapper_joins_repeats_and_marks_optional_parts():
    forms = lambda page: [node["form"] for node in page_nodes(page)]
    assert forms(_page(1, 3)) == forms(_page(2, 9))
    merged = merge_wrappers(page_nodes("<p>a</p><hr><h2>b</h2>"), page_nodes("<p>c</p><h2>d</h2>"))
    assert [node["form"] for node in merged if node["some"]] == ["hr"]


def test_container_of_changing_text_is_found():
    wrapper = page_nodes(_page(1, 3))
    for number in range(2, 6):
        wrapper = merge_wrappers(wrapper, page_nodes(_page(number, number)))
    assert main_container(wrapper) == "body div.content"


def test_texts_of_a_table_of_pages(spark):
    rows = [(i, f"https://{'a' if i % 2 else 'b'}.example/x/{i}", _page(i, i % 5 + 1, "article" if i % 2 else "div class=content"), "old") for i in range(40)]
    rows += [(100, None, None, None), (101, "no host", "", None), (102, "https://a.example/", "plain words only", None), (3, rows[3][1], rows[3][2], "old")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["page_id"] < 100:
            assert row["text"] == _expected(row["page_id"], row["page_id"] % 5 + 1)
    assert {row["page_id"]: row["text"] for row in found if row["page_id"] >= 100} == {100: "", 101: "", 102: "plain words only"}
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_long_and_broken_pages():
    assert main_text("<p>" * 3000 + "deep", "") == "deep"
    assert main_text("<article><p>one</div></p>two <", "body article") == "one\ntwo <"
    assert main_text("<script>never closed", "") == ""
