import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from metrostar.llm.prefix_bpe import PrefixBpe, token_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def coder():
    with open(PATH, encoding="utf-8") as file:
        return PrefixBpe(file.read())


def check(coder, text):
    library = Tokenizer.from_file(PATH)
    ids = library.encode(text, add_special_tokens=False).ids
    assert coder.encode(text).tolist() == ids, text[:80]
    assert coder.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)


def test_ids_match_the_library(coder):
    draw = random.Random(6)
    alphabets = ["aes t", "abcdefghijklmnopqrstuvwxyz'", "ABc é ñ́o", "0123 .,!?-", "ha", "=-", "\t\n \r\x1c x", "日本語の", "ΣσςİIßẞ "]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 40))) for _ in range(1500)]
    texts += ["".join(chr(draw.choice([draw.randint(0, 0x2FFF), draw.randint(0x10000, 0x1FFFF)])) for _ in range(40)) for _ in range(300)]
    check(coder, "\n".join(texts))
    for text in texts[:200]:
        check(coder, text)


@pytest.mark.parametrize(
    "text",
    ["", " ", "a<|endoftext|>b <|startoftext|><|endoftext|>", "e<|endoftext|>́", "<|endoftext", "a" * 30_000, "ab" * 9_000 + " x", "word " * 50_000],
)
def test_odd_texts_match_the_library(coder, text):
    check(coder, text)


def test_a_word_whose_runs_overlap():
    # "aaa" merges its first pair; "abc" takes bc before ab.
    merges = ["b c", "a b", "a a"]
    vocabulary = {token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "aa"])}
    model = {"type": "BPE", "vocab": vocabulary, "merges": merges, "dropout": None, "unk_token": None, "end_of_word_suffix": None}
    described = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None}
    definition = json.dumps(described | {"model": model, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}})
    coder, library = PrefixBpe(definition), Tokenizer.from_str(definition)
    for word in ("aaa", "abc", "aaaabc", "abab", "aabbcc", "cba"):
        assert coder.encode(word).tolist() == library.encode(word).ids


def test_settings_that_change_ids_are_refused():
    with open(PATH, encoding="utf-8") as file:
        described = json.load(file)
    described["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        PrefixBpe(json.dumps(described))


def test_columns_keep_every_row(spark):
    encode, decode = token_columns(PATH)
    rows = [(1, "Some words"), (1, "Some words"), (2, None), (3, ""), (4, " \n"), (5, "long " * 30_000)]
    docs = spark.createDataFrame(rows, "ids long, text string")
    found = docs.select("text", encode("text").alias("tokens")).select("text", "tokens", decode("tokens").alias("decoded")).collect()
    library = Tokenizer.from_file(PATH)
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["tokens"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert docs.limit(0).select(encode("text")).count() == 0
