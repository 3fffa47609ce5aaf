import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhall.llm import task_side, tokens
from tallyhall.llm.task_side import word_hashes
from tallyhall.llm.tokens import Encoder
from tests.llm.support import make_edge_case_documents, tokenizer, split_words

FRAGMENTS = [
    *"ab Z1,.'!-/\n\t\r\x00\x1c\x85\xa0\u0301\u030c\u2003\u3000éÀΣİ中😀",
    *(
        "  ",
        "'s",
        "'S",
        "'ll",
        " the",
        " The",
        " J",
        "\nJ",
        "<|endoftext|>",
        " <|Endoftext|>",
    ),
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    return tokenizer(request.param), Encoder(tokenizer(request.param).to_str())


def assert_encoding_matches_reference(reference_tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=1).to_pylist()
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [
        np.frombuffer(ids, f"<u{encoder.id_bytes}").tolist() for ids in encoded
    ] == expected


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(pair, texts):
    assert pair[1].by_word
    assert_encoding_matches_reference(*pair, texts)


def test_small_chunks_and_full_cache_do_not_affect_encoding(pair, samples, monkeypatch):
    monkeypatch.setattr(task_side, "PORTION_BYTES", 20_000)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100_000)
    texts = pq.read_table(f"{samples(0.001)}/documents.parquet")["text"].to_pylist()
    assert_encoding_matches_reference(
        *pair, texts + [row[1] for row in make_edge_case_documents()]
    )


def test_cross_word_merges_use_full_text_encoding_and_large_ids_use_four_bytes():
    reference_tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 2, "t": 3, "e ": 70_000}, [("e", " ")])
    )
    encoder = Encoder(reference_tokenizer.to_str())
    assert (encoder.by_word, encoder.id_bytes) == (False, 4)
    assert_encoding_matches_reference(reference_tokenizer, encoder, ["te te", None])


@given(TEXTS)
def test_word_hashes_match_if_and_only_if_words_match(texts):
    hashes, offsets = word_hashes(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
