import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import warc
from starsift.llm.queries import archived_pages
from starsift.llm.warc_format import read_chunks
from tests.llm.corpora import random_text, sample_folder, read_sample_rows
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values

COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "intact",
]
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest STRING, payload STRING"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_revisit_bytes=0):
    records = []
    for page_id, payload in pages:
        max_id = max(
            (
                other_id
                for other_id, body in pages
                if body == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if page_id != max_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        records.append(
            dict(
                zip(
                    COLUMNS, (page_id, len(payload), sha1(payload), *type_and_ref, True)
                )
            )
        )
    return records


def make_warc_record(block, *headers):
    lines = [
        b"WARC/1.0",
        *headers,
        b"Content-Length: %d" % len(block),
        b"",
        block,
        b"",
        b"",
    ]
    return b"\r\n".join(lines)


def test_sample_pages_round_trip(spark):
    pages = [
        (row["page_id"], row["html"].encode()) for row in read_sample_rows("pages")
    ]
    assert_same_rows(archived_pages(spark, sample_folder()), expected_records(pages))


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_edge_case_pages_round_trip_byte_for_byte(
    spark, like_a_cluster, tmp_path, monkeypatch, least_bytes
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 50_000)
    htmls = [
        None,
        "",
        "ü😀",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        random_text(1, 60_000),
        "tiny",
        "tiny",
        *["a hot page"] * 450,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[2],
        rows[8],
        (None, None, "a hot page"),
        (None, "https://example.org/a b\r\nPage-ID: 7", "no id"),
    ]
    pages = spark.createDataFrame([(*row, "own", "own") for row in rows], PAGES_SCHEMA)
    archives = warc.write_archives(pages, f"file://{tmp_path}/with space", least_bytes)
    chunks = warc.read_archive_chunks(archives, chunk_bytes=10_000)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_same_rows(
        warc.resolve_records(chunks).select(COLUMNS),
        expected_records(payloads, least_bytes),
    )

    record_chunks = sorted(
        max(group_rows(chunks, "record_id").values(), key=len),
        key=lambda chunk: chunk["chunk_no"],
    )
    payload = payloads[4][1]
    assert [chunk["data"] for chunk in record_chunks] == [
        payload[i : i + 10_000] for i in range(0, len(payload), 10_000)
    ]
    assert all(
        chunk["digest_so_far"] == sha1(payload[: chunk["bytes_so_far"]])
        for chunk in record_chunks
    )
    first_member = zlib.decompressobj(31).decompress(
        Path(archives.first()["path"].removeprefix("file:")).read_bytes()
    )
    assert first_member.count(b"WARC-Record-ID") == 1 and first_member.endswith(
        b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    "damage", [None, lambda archive: archive[:-20], lambda archive: b""]
)
def test_oversized_url_drops_no_pages_and_corrupt_archive_raises(
    spark, tmp_path, monkeypatch, damage
):
    urls = [
        f"https://example.org/{'a' * (2 << 20) * (page_id == 2)}"
        for page_id in range(10)
    ]
    pq.write_table(
        pa.table({"page_id": range(10), "url": urls, "html": [*"0123456789"]}),
        tmp_path / "pages.parquet",
    )
    write_archives = warc.write_archives

    def write_and_corrupt(*args):
        # Deliberately corrupt the archive after writing it.
        manifest = write_archives(*args)
        file = Path(manifest.first()["path"].removeprefix("file:"))
        file.write_bytes(damage(file.read_bytes()))
        return manifest

    if damage:
        monkeypatch.setattr(warc, "write_archives", write_and_corrupt)
        with pytest.raises(ValueError, match="is damaged"):
            archived_pages(spark, str(tmp_path))
    else:
        assert_same_rows(
            archived_pages(spark, str(tmp_path)),
            expected_records([(n, b"%d" % n) for n in range(10)]),
        )


def test_empty_input_yields_no_records(spark, tmp_path):
    archives = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
    )
    assert warc.resolve_records(warc.read_archive_chunks(archives)).count() == 0


def test_reads_external_archives_up_to_first_corrupt_record(spark, tmp_path):
    # The archives are synthetic, and two are deliberately truncated.
    info = make_warc_record(
        b"software: test\r\n\r\nmore",
        b"warc-type: warcinfo",
        b"WARC-Target-URI: folded",
        b"\tline",
    )
    orphan = make_warc_record(
        b"", b"WARC-Type: revisit", b"WARC-Refers-To: <urn:elsewhere>"
    )
    (tmp_path / "plain one.warc").write_bytes(info + orphan)
    (tmp_path / "cut.warc").write_bytes(info + info[:-10])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(info) + gzip.compress(info)[:30]
    )
    records = collect_rows(
        warc.resolve_records(
            warc.read_archive_chunks(warc.find_archives(spark, str(tmp_path)))
        )
    )
    valid_records = [row for row in records if not row["error"]]
    assert values(valid_records, "record_type", "url", "payload_bytes") == [
        ("revisit", None, None),
        *[("warcinfo", "folded line", 22)] * 3,
    ]
    assert len(records) == len(valid_records) + 2


def test_oversized_record_is_streamed_with_bounded_memory():
    archive = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(make_warc_record(bytes(40 << 20)), 1))
    )
    tracemalloc.start()
    size = sum(len(chunk[-1]) for chunk in read_chunks("big", archive, 1 << 16))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 40 << 20 and peak < 2 << 20
