import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallyhall.llm.queries import record_round_trip
from tallyhall.llm.records import (
    encode_frame,
    read_records,
    decode_frame,
    write_records,
)
from tests.llm.support import (
    compute_crc32,
    encode_document,
    make_edge_case_documents,
    generate_text,
)

ROWS = make_edge_case_documents() + [
    (i * 7 % 101, generate_text(i, i)) for i in range(101)
]


def masked_crc(data: bytes) -> int:
    bits = f"{zlib.crc32(data):032b}"
    return (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32


def scan(directory: str) -> list[tuple]:
    """Parse the record files sequentially according to the format spec, without using the index."""
    data = b"".join(
        path.read_bytes() for path in sorted(Path(directory).glob("*.records"))
    )
    records = []
    while data:
        length, length_checksum = struct.unpack_from("<QI", data)
        payload, (checksum,) = data[12 : 12 + length], struct.unpack_from(
            "<I", data, 12 + length
        )
        assert (length_checksum, checksum) == (
            masked_crc(data[:8]),
            masked_crc(payload),
        )
        id_bytes, has_id, doc_id = struct.unpack_from("<BBq", payload)
        records.append(
            (
                doc_id if has_id else None,
                tuple(np.frombuffer(payload[10:], f"<u{id_bytes}").tolist()),
            )
        )
        data = data[16 + length :]
    return records


@pytest.fixture(scope="module")
def store(table, vocabulary, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("records") / "a store")
    return (
        write_records(
            table(ROWS, also=["file", "offset"]), directory, vocabulary, files=4
        ),
        directory,
    )


def test_files_contain_all_rows_sorted_by_doc_id(store):
    records = scan(store[1])
    assert Counter(records) == Counter(
        (row[0], tuple(encode_document(row[1]))) for row in ROWS
    )
    assert [doc_id for doc_id, _ in records] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]


def test_indexed_reads_return_same_records_in_file_or_shuffled_order(store):
    def read(seed):
        rows = read_records(*store, seed=seed).collect()
        return [
            (row.start, (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())))
            for row in rows
        ]

    records = scan(store[1])
    in_order, shuffled = read(None), read(1)
    assert in_order == list(
        zip(accumulate((len(ids) for _, ids in records), initial=0), records)
    )
    assert sorted(shuffled) == in_order != shuffled == read(1) != read(2)


def test_detects_corrupted_or_truncated_frames():
    frame = encode_frame(b"payload")
    assert decode_frame(frame, "here") == b"payload"
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="Damaged"):
                decode_frame(corrupted, "here")


def test_read_rejects_corrupted_file_and_write_rejects_existing_store(
    table, vocabulary, out
):
    index = write_records(table([(1, "some words")]), out, vocabulary)
    (file,) = Path(out).glob("*.records")
    # Simulate corruption by changing the last token ID to 2.
    file.write_bytes(file.read_bytes()[:-6] + b"\x02" + file.read_bytes()[-5:])
    with pytest.raises(PythonException, match="Damaged"):
        read_records(index, out).collect()
    with pytest.raises(FileExistsError):
        write_records(table([]), out, vocabulary)


def test_round_trip_reports_start_offsets_and_checksums(spark, corpus):
    first = encode_document("one two three")
    last = encode_document("four")
    rows = record_round_trip(
        spark, corpus(documents=[(9, "four"), (2, "one two three"), (5, None)])
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (2, 0, 4, compute_crc32(first)),
        (5, 4, 1, compute_crc32([1])),
        (9, 5, 2, compute_crc32(last)),
    ]


def test_empty_corpus_returns_no_records(spark, corpus):
    assert record_round_trip(spark, corpus()).collect() == []
