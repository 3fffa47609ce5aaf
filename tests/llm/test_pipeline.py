import base64
import random
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import STAGES, keep_known_languages, mask_secrets, pack, run
from tallyhall.llm.task_side import SMALL_BATCHES
from tests.llm.support import encode_document, make_edge_case_documents, generate_text
from tests.support import assert_same_rows
from tests.test_recovery import simulate_executor_data_loss

RESULT_NAMES = [
    "score",
    "lang_pred",
    "kept",
    "class_id",
    "contaminated",
    "n_words",
    "findings",
    "changed",
]


def test_each_stage_processes_previous_stage_output(spark, corpus, out):
    # The password is a dummy test value.
    texts = {
        1: generate_text(1, 200),
        2: "12345 ...",
        3: generate_text(1, 200) + " and a little more",
        4: f"{generate_text(4, 50)} {generate_text(9, 20)}",
        5: f"{generate_text(5, 50)} password=made-up-value end",
        6: generate_text(6, 3000),
    }
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    segments = run(
        spark,
        corpus(documents=documents, benchmark=[(1, generate_text(9, 20))]),
        out=out,
    ).collect()

    outputs = [
        sorted(spark.read.parquet(f"{out}/{name}").collect()) for name, _ in STAGES[:-1]
    ]
    assert [[row.doc_id for row in rows] for rows in outputs] == [
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
    ]
    masked = f"{generate_text(5, 50)} password=[REDACTED] end"
    assert outputs[-1] == [
        documents[0],
        (5, masked, "en", "web", len(masked)),
        documents[5],
    ]
    packed = np.frombuffer(b"".join(segment.ids for segment in sorted(segments)), "<u2")
    assert packed.tolist() == [
        token for row in outputs[-1] for token in encode_document(row.text)
    ]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [-5, 9001, 9002, 9003, 9004, None]),
        ("near_dedup", [9002, 9006, None]),
        ("decontamination", [9006, 9006]),
        ("secret_scan", []),
    ],
)
def test_stage_preserves_retained_edge_case_rows_and_recovers_from_executor_loss(
    spark, corpus, table, stage, dropped
):
    documents = table(make_edge_case_documents(), also=RESULT_NAMES)
    result = dict(STAGES)[stage](spark, documents, corpus(benchmark=[(1, "row twice")]))
    assert result.columns == documents.columns
    before = Counter(documents.collect())
    after = Counter(result.collect())
    assert after <= before and Counter(
        row.doc_id for row in (before - after).elements()
    ) == Counter(dropped)
    baseline = result.toArrow()
    simulate_executor_data_loss(spark)
    assert_same_rows(result.select("*"), baseline)


def test_packing_handles_edge_case_rows_and_recovers_from_executor_loss(spark, table):
    segments = pack(spark, table(make_edge_case_documents(), also=RESULT_NAMES), "")
    baseline = segments.toArrow()
    assert sum(baseline["length"].to_pylist()) == sum(
        len(encode_document(text)) for _, text, *_ in make_edge_case_documents()
    )
    simulate_executor_data_loss(spark)
    assert_same_rows(segments.select("*"), baseline)


@pytest.mark.parametrize("label", [None, "en"])
def test_drops_unknown_scripts_and_noise_and_keeps_known_languages(
    spark, samples, label
):
    known_df = spark.read.parquet(f"{samples(0.01)}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unknown_texts = [
        "今天的天气很好，我们一起去公园散步，然后回家吃饭。" * 3,
        "Сегодня хорошая погода, и мы идём гулять в парк, а потом домой.",
        base64.b64encode(random.Random(0).randbytes(300)).decode(),
        "zzzz qqqq " * 5,
    ]
    unknown_df = spark.createDataFrame(
        [(-1, text, label) for text in unknown_texts], known_df.schema
    )
    retained_ids = (
        keep_known_languages(spark, known_df.union(unknown_df), "")
        .toArrow()["doc_id"]
        .to_pylist()
    )
    assert -1 not in retained_ids and len(retained_ids) >= 0.998 * known_df.count()


def test_masks_secrets_without_length_column(spark):
    # The password is a dummy test value.
    documents = spark.createDataFrame(
        [(1, "password=made-up-value")], "doc_id bigint, text string"
    )
    assert mask_secrets(spark, documents, "").collect() == [(1, "password=[REDACTED]")]


def test_keeps_all_texts_with_letters_when_no_language_labels_exist(spark, table):
    filtered_df = keep_known_languages(
        spark, table([(1, "words"), (2, "123"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_corpus_returns_no_segments_and_preserves_session_batch_sizes(
    plain_session, corpus
):
    assert run(plain_session, corpus()).collect() == []
    assert not any(plain_session.conf.get(key, None) for key in SMALL_BATCHES)
