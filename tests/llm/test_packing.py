"""Token ids against the vocabulary's own tokenizer, and cuts against exhaustive search."""

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm.packing import best_cuts, encode, load_encoding, pack_documents, read_ranks


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("text", [
    "a" + " " * 2_000_000 + "b", "\n" * 1_500_000, "x" + " \t" * 700_000 + " y " + "\r\n" * 900_000 + " end.",
    "Don't  stop\n\n 12345 — naïve 日本語 😀\x1c!", ""], ids=["blanks", "lines", "mixed", "short", "empty"])
def test_ids_equal_the_tokenizer(tokenizer, text):
    assert encode(load_encoding(read_ranks()), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_are_the_cheapest():
    draw = random.Random(6)
    for _ in range(200):
        at = np.array([0, *sorted(draw.sample(range(1, 30), 8))])
        costs = np.array([0.0, *(draw.choice([0.0, 1.0, 3.0]) for _ in at[1:-1]), 0.0])
        window = max(8, int(np.diff(at).max()))

        def price(cuts):
            return sum(window - (b - a) + costs[list(at).index(b)] for a, b in itertools.pairwise(cuts))

        every = [[0, *inner, at[-1]] for n in range(len(at) - 1) for inner in itertools.combinations(at[1:-1].tolist(), n)]
        fitting = [price(c) for c in every if max(b - a for a, b in itertools.pairwise(c)) <= window]
        assert price(best_cuts(at, costs, window).tolist()) == min(fitting)


def test_empty_table_and_long_blanks(spark):
    schema = "doc_id long, text string, length string"
    assert pack_documents(spark.createDataFrame([], schema), read_ranks()).count() == 0
    rows = pack_documents(spark.createDataFrame([(1, " " * 1_200_000, "x"), (2, None, None)], schema), read_ranks())
    assert {r[0]: r[1] for r in rows.groupBy("doc_id").sum("length").collect()} == {1: 1_200_001, 2: 1}
