import re
from random import Random

import pytest

from riskengine.llm import jobs, plain_sql
from riskengine.llm.decontamination import (
    AUTOMATON_TEXT_BYTES,
    find_benchmark_hits,
    drop_contaminated,
)
from riskengine.sources.scratch import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, run_sql, words
from tests.support.compare import assert_same_rows, values

WORD_PATTERN = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

BENCHMARK_ITEMS = [
    *((item_id, prose(14, f"item {item_id}")) for item_id in (2, 9, 10)),
    (11, prose(12, "item 2")),
    (9, "The Answer: 42!"),
    (12, "Zwölf"),
    (None, "nameless item"),
    (13, None),
    (14, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


def reference_matches(text: str | None) -> tuple:
    def find_words(raw_text):
        return list(WORD_PATTERN.finditer((raw_text or "").encode().lower().decode()))

    word_matches = find_words(text)
    hit_positions = set()
    item_ids = set()
    doc_words = [word[0] for word in word_matches]
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = [word[0] for word in find_words(item_text)]
        ngram_size = min(len(item_words), 10)
        item_ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        ]
        for i in range(len(doc_words)):
            if ngram_size and doc_words[i : i + ngram_size] in item_ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    spans = [word_matches[i].span() for i in sorted(hit_positions)]
    return (
        len(doc_words),
        [start for start, _ in spans],
        [end for _, end in spans],
        sorted(item_ids),
    )


@pytest.mark.parametrize("automaton_text_bytes", [AUTOMATON_TEXT_BYTES, 200])
def test_hits_match_reference_implementation(spark, automaton_text_bytes):
    rng, leaked_words = Random(6), words(14, "item 2")
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(leaked_words[:9]),
        " ".join(leaked_words[:5]),
        " ".join(leaked_words[5:]),
    ]
    texts += [
        "x" + " ".join(leaked_words[:10]),
        "…é THE answer -- 42",
        "the answer 421",
    ]
    texts += ["ZWÖLF, zwölf", "Nameless\nitem", "the", "answer 42"]
    texts.append(f"{prose(45_000, 3)} {' '.join(leaked_words)}")
    for seed in range(60):
        excerpt = words(14, f"item {rng.choice([2, 9, 10])}")[
            rng.randrange(4) : rng.randint(10, 14)
        ]
        doc_words = [
            *words(5, seed),
            *excerpt,
            "the",
            "answer",
            str(rng.randint(41, 42)),
        ]
        texts.append(
            "".join(
                word.title() + rng.choice([" ", ", ", "\n\n", "_"])
                for word in doc_words
            )
        )
    docs_df = documents(spark, list(enumerate(texts)))
    expected = [(doc_id, *reference_matches(text)) for doc_id, text in enumerate(texts)]
    options = {"automaton_text_bytes": automaton_text_bytes}
    assert values(find_benchmark_hits(docs_df, benchmark(spark), **options)) == expected
    clean_df = drop_contaminated(docs_df, benchmark(spark), **options)
    assert values(clean_df, "doc_id") == [row[0] for row in expected if not row[2]]
    assert clean_df.columns == docs_df.columns


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = create_small_df(
        spark, [(1, "the answer"), (2, "42")], "doc_id bigint, text string"
    ).coalesce(1)
    assert values(find_benchmark_hits(docs_df, benchmark(spark)), "item_ids") == [
        [],
        [],
    ]


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    docs_df = documents(spark, [(None, "zwölf"), (1, "zwölf"), (1, "zwölf")])
    assert values(find_benchmark_hits(docs_df, benchmark(spark))) == [
        (i, 1, [0], [5], ["12"]) for i in (1, 1, None)
    ]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 3
    assert find_benchmark_hits(documents(spark, []), benchmark(spark)).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.BENCHMARK_OVERLAP, sample_dir)
    assert True in values(expected, "contaminated")
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir), expected)
