"""Compare the prefix-filtered join with a brute-force sliding-window scan."""

import re
from collections import Counter
from random import Random

import pytest

from chronomart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from chronomart.session import create_literal_df
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    prose,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results = Counter()
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        results[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(matched_ids)),
        ] += 1
    return results


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS words", "1 AS size"
    )


def collect_contamination(spark, rows, items, config=OverlapConfig()) -> Counter:
    results = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    ).collect()
    return Counter(
        (*row[:3], tuple(row.hit_words), tuple(row.item_ids)) for row in results
    )


@pytest.mark.parametrize("slots", [OverlapConfig.filter_slots, 1])
def test_contamination_matches_brute_force_on_small_vocabulary(
    spark, at_both_sizes, slots
):
    rng = Random(1)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = [(n, random_text(rng.choice([3, 6, 9, 10, 11, 25]))) for n in range(15)]
    rows = [(n, random_text(rng.randint(0, 80))) for n in range(80)]
    assert collect_contamination(
        spark, rows, items, OverlapConfig(filter_slots=slots)
    ) == brute_force_contamination(rows, items)


def test_edge_cases_match_brute_force(spark):
    item, long_text = prose(1, 30), prose(2, 50_000)
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, None),
        (3, "?!"),
        (None, "Nameless one"),
        (4, "Éclair"),
        (5, "z " * 12),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, item),
        (3, item),
        (3, "clean"),
        (4, f"{long_text} {item} {long_text}"),
    ]
    rows += [
        (5, "NAMELESS, one"),
        (6, "éclair"),
        (7, "ÉCLAIR"),
        (8, " ".join(item.split()[:9])),
        (9, "z " * 3000),
    ]
    rows += [(10, " ".join(reversed(item.split())))]
    assert collect_contamination(spark, rows, items) == brute_force_contamination(
        rows, items
    )


def test_empty_inputs_have_no_contamination(spark):
    assert collect_contamination(spark, [(1, "two words")], []) == Counter(
        [(1, 2, 0, (), ())]
    )
    assert collect_contamination(spark, [], [(1, "two words")]) == Counter()


def test_lower_containment_threshold_extends_prefix_and_tolerates_changed_word(spark):
    item = prose(5, 10)
    rows = [(n, replace_random_words(item, n, 1)) for n in range(20)] + [
        (20, " ".join(item.split()[:5]) + " " + prose(6, 5))
    ]
    results = collect_contamination(
        spark, rows, [(1, item)], OverlapConfig(shingle_words=2, containment=0.7)
    )
    assert {doc_id for doc_id, _, num_hits, _, _ in results if num_hits} == set(
        range(20)
    )


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark):
    docs_df = make_documents_df(
        spark, [(1, prose(1, 30)), (2, prose(2, 30)), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, prose(1, 12))]))
    assert sorted(clean_df.collect()) == sorted(docs_df.where("doc_id > 1").collect())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(clean_df))
