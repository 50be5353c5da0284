"""Benchmark passages of every length against a search through all places, on made-up rows."""

import random
from math import ceil

import pytest

from facetflow.llm.decontamination import contaminated, short_masks

LETTERS = "abcdefghijklmnop"


def passages(doc, item):
    """Whether some stretch of the item's words agrees with the document in enough places."""
    width = min(len(item), 13)
    for shift in range(-len(item), len(doc)):
        same = [0 <= shift + i < len(doc) and doc[shift + i] == word for i, word in enumerate(item)]
        if any(sum(same[i : i + width]) >= ceil(width * 0.8) for i in range(len(item) - width + 1)):
            return True
    return False


def changed(draw, words, count):
    words = list(words)
    for at in draw.sample(range(len(words)), min(count, len(words))):
        words[at] = "changed"
    return words


@pytest.mark.parametrize("size", range(1, 13))
def test_one_mask_ignores_all_changed_words(size):
    from itertools import combinations

    for places in combinations(range(size), size - ceil(size * 0.8)):
        assert any(all(mask[i] == "0" for i in places) and "1" in mask for mask in short_masks(size))


def test_items_of_all_lengths(spark):
    draw = random.Random(12)
    items = [draw.choices(LETTERS, k=size) for size in range(1, 19) for _ in range(2)]
    docs = [draw.choices(LETTERS, k=draw.randint(0, 60)) for _ in range(40)]
    docs += [[*draw.choices(LETTERS, k=draw.randint(0, 9)), *changed(draw, item, draw.randint(0, 3)), *draw.choices(LETTERS, k=draw.randint(0, 9))] for item in items for _ in range(3)]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id int, text string").repartition(8)
    table = spark.createDataFrame([(i, ", ".join(words).upper()) for i, words in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(rows, table).collect()}
    assert got == {(i, k) for i, doc in enumerate(docs) for k, item in enumerate(items) if passages(doc, item)}


def test_scripts_without_spaces(spark):
    item = "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3068\u3066\u3082\u826f\u3044\u3067\u3059\u306d"
    texts = [f"\u3042{item}\u3048", f"\u3042{item[:5]}\u3048{item[6:]}", item[::-1], "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id for r in contaminated(rows, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()} == {0, 1}
