import base64
import hashlib
import os

import zstandard

from strata.llm import warc
from tests.llm.odd_texts import ODD


def archived(spark, tmp_path, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, frame string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path, **options)
    return path, {(r.page_id, r.payload): r for r in warc.read_archives(spark, path).collect()}


def test_pages_come_back_with_their_payload(spark, tmp_path):
    # Made-up pages, long enough to learn a dictionary from.
    bodies = [f"<html><p>{i} {'common words of every page ' * (i % 9)}{i * i}</p></html>" for i in range(300)] + ODD
    rows = [(i, f"http://a.example/{i}", body, None) for i, body in enumerate(bodies)]
    path, found = archived(spark, tmp_path, rows)
    first = {}
    for i, _, body, _ in rows:
        payload = (body or "").encode()
        earlier = first.setdefault(payload, i)
        row = found[i, payload if earlier == i else None]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if earlier == i else ("revisit", earlier))
        assert row.url == f"http://a.example/{i}"
    assert len(found) == len(rows)


def test_an_archive_is_one_stream_for_other_tools(spark, tmp_path):
    rows = [(i, None, f"<p>page {i} of a site with a common frame</p>" * 3, None) for i in range(400)]
    path, _ = archived(spark, tmp_path, rows)
    records = 0
    for name in os.listdir(path):
        if name.startswith("part-"):
            data = (tmp_path / "archives" / name).read_bytes()
            assert data[:4] == warc.DICTIONARY_MARK
            size = int.from_bytes(data[4:8], "little")
            dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
            decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
            text = decoder.stream_reader(data, read_across_frames=True).read()
            records += text.count(b"WARC/1.1\r\n")
    assert records == len(rows)


def test_small_payloads_and_rows_without_a_key_are_not_referred_to(spark, tmp_path):
    rows = [(1, "u", "ab", None), (2, "u", "ab", None), (None, "u", "longer", None), (4, "u", "longer", None), (5, "u\r\nX: y", "longer", None)]
    _, found = archived(spark, tmp_path, rows, smallest=3)
    assert {key[0] for key, row in found.items() if row.record_type == "response"} == {1, 2, None, 4}
    assert found[5, None].refers_to == 4
    assert found[5, None].url == "u%0D%0AX:%20y"


def test_repeated_rows_and_no_rows(spark, tmp_path):
    _, found = archived(spark, tmp_path, [(1, "u", "same", None), (1, "u", "same", None)])
    assert [row.record_type for row in found.values()] == ["response"]
    assert not archived(spark, tmp_path / "none", [])[1]


def test_a_frame_never_holds_the_line_end():
    framer = warc.Framer(None)
    usual, data = framer.usual, b"some text"

    class Unlucky:
        def compress(self, data: bytes) -> bytes:
            return usual.compress(data) + warc.LINE_END.encode()

    framer.usual = Unlucky()
    frame = framer.frame(data)
    assert warc.LINE_END.encode() not in frame and zstandard.decompress(frame) == data
