from collections import defaultdict

import numpy as np
import pytest

from tallyhall.llm.rollups import (
    GROUP_COLUMNS,
    TokenRollup,
    delete_deltas,
    insert_deltas,
    update_deltas,
    token_counts,
)
from tallyhall.llm.tokens import Vocabulary
from tallyhall.sources import folders
from tests.llm.support import make_edge_case_documents, tokenizer


def reference_totals(
    rows, version: str, tokenizer_file: str = "word_bpe_49k.json"
) -> dict:
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in rows:
        tokens = tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False)
        totals[source, lang, version] += [1, len(tokens), len((text or "").encode())]
    return {group: tuple(sums) for group, sums in totals.items()}


def collect_totals_by_group(totals) -> dict:
    return {row[:3]: row[3:] for row in totals.collect()}


def test_totals_match_full_recompute_after_inserts_updates_and_deletes(
    spark, table, vocabulary, out
):
    def count_tokens(rows):
        return token_counts(
            table(rows, also=["tokenizer", "n_tokens", "cell"]), vocabulary
        )

    rollup = TokenRollup(spark, out)
    rows = make_edge_case_documents()
    assert rollup.commit("first", insert_deltas(count_tokens(rows)))
    assert collect_totals_by_group(rollup.totals()) == reference_totals(
        rows, vocabulary.version
    )

    updated = [
        (-5, "shorter, and moved", "de", None),
        (9001, "no longer null", "en", "web"),
    ]
    assert rollup.commit(
        "second",
        update_deltas(count_tokens(rows[:2]), count_tokens(updated)),
        delete_deltas(count_tokens(rows[2:7])),
    )
    expected = reference_totals(updated + rows[7:], vocabulary.version)
    assert (
        collect_totals_by_group(rollup.totals()) == expected
        and ("books", "en", vocabulary.version) not in expected
    )
    assert (
        collect_totals_by_group(
            rollup.deltas()
            .groupBy(*GROUP_COLUMNS)
            .sum()
            .filter("`sum(n_documents)` > 0")
        )
        == expected
    )


def test_totals_are_grouped_by_tokenizer_version(spark, table, vocabulary, out):
    rows = make_edge_case_documents()[:2]
    byte_vocab = Vocabulary.load(spark, "byte_bpe_50k.json")
    rollup = TokenRollup(spark, out)
    rollup.commit(
        "both",
        *(
            insert_deltas(token_counts(table(rows), vocab))
            for vocab in (vocabulary, byte_vocab)
        )
    )
    expected = reference_totals(rows, vocabulary.version) | reference_totals(
        rows, byte_vocab.version, "byte_bpe_50k.json"
    )
    assert collect_totals_by_group(rollup.totals()) == expected and len(expected) == 2


def test_batch_commit_is_atomic_and_idempotent(
    spark, table, vocabulary, out, monkeypatch
):
    def fail_rename(*_):
        raise OSError("lost before the commit")

    rollup = TokenRollup(spark, out)
    deltas = insert_deltas(token_counts(table([(1, "a b", "en", "web")]), vocabulary))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "rename", fail_rename)
        rollup.commit("day-1", deltas)
    assert rollup.totals().isEmpty()
    assert [TokenRollup(spark, out).commit("day-1", deltas) for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_totals_by_group(rollup.totals()) == {
        ("web", "en", vocabulary.version): (1, 2, 3)
    }


def test_accepts_empty_batches_and_rejects_invalid_batches(
    spark, table, vocabulary, out
):
    rollup = TokenRollup(spark, out)
    assert rollup.commit("nothing", insert_deltas(token_counts(table([]), vocabulary)))
    deletes = delete_deltas(
        token_counts(table([(1, "never added", "en", "web")]), vocabulary)
    )
    with pytest.raises(ValueError, match="never counted"):
        rollup.commit("wrong", deletes)
    with pytest.raises(ValueError, match="batch name"):
        rollup.commit("../elsewhere", deletes)
    assert rollup.totals().isEmpty()
