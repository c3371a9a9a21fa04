"""Web archives (WARC) whose records are compressed one by one with a shared dictionary.

Web pages resemble each other more than themselves, so a dictionary learned from
some records compresses each record alone almost as well as all together.  An
archive starts with the dictionary in a frame that decoders skip; each record
is a frame of its own and can be read without the others.

Spark's text writer and reader store the frames.  The line end between them is
an empty frame to be skipped: to any decoder an archive is one stream of frames,
and Spark can split it.  A lost task leaves no half-written archive.  Names end
in ``.txt``; the content is that of ``.warc.zst`` files.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import stored

# Marks of frames that decoders skip: that of a dictionary, and a whole empty frame as text.
DICTIONARY_MARK = (0x184D2A5D).to_bytes(4, "little")
LINE_END = "P*M\x18\0\0\0\0"
# The dictionary is learned from about so many records, whose payloads have at most so many bytes.
SAMPLE_RECORDS, SAMPLE_BYTES = 2000, 32_768
DICTIONARY_BYTES = 65_536
# Records that a task compresses or unpacks at a time.
TOGETHER = 200
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def record(page: int | None, url: str | None, payload: bytes, sha1: str, first: int | None, date: str) -> bytes:
    """One archived page; with ``first``, a reference to that page's record, which holds the same payload."""
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page is None else page}>",
        "WARC-Date": date,
        # A line break or blank in a URL would end the field.
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
    }
    if first is not None:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{_PAGE}{first}>"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is None:
        block += payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by name, without the first line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def parse(data: bytes) -> tuple:
    """``page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload`` of a record.

    Digest and length of a response are those of the payload it holds; a
    revisit states those of the payload it refers to, and holds none.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    else:
        digest, length, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(_fields(http)["Content-Length"]), None
    names = _page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"]
    return (*names, digest, length, _page(fields.get("WARC-Refers-To")), payload)


class Framer:
    """Compresses records to frames that do not hold the line end's bytes."""

    def __init__(self, dictionary: bytes | None) -> None:
        self.dictionary = dictionary and zstandard.ZstdCompressionDict(dictionary)
        self.usual = self._compressor(3)

    def _compressor(self, level: int) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=level, dict_data=self.dictionary or None, write_checksum=True)

    def frame(self, data: bytes) -> bytes:
        frame = self.usual.compress(data)
        # Levels differ in how they write the same data.
        others = iter(range(4, 20))
        while LINE_END.encode() in frame:
            frame = self._compressor(next(others)).compress(data)
        return frame


def learn_dictionary(records: list[bytes]) -> bytes | None:
    """A compression dictionary for records like these; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return None


def _revisits(rows: DataFrame, smallest: int) -> DataFrame:
    """Pages whose payload a page with a smaller number has too: ``id, sha1, first``."""
    known = rows.filter(F.col("id").isNotNull() & (F.octet_length("payload") >= smallest)).select("id", "sha1")
    groups = known.groupBy("sha1").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return known.join(groups.drop("last"), "sha1").filter("id > first").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    smallest: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for every page to archives below ``path``, one for each partition of ``pages``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the
    smallest key is stored as a response; the others revisit it and store no
    payload.  A null payload counts as empty.  Pages without a key, and rows that
    repeat both key and payload of a response, are responses too.  ``date`` is
    the time of the crawl.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))

    def records(batch: pd.DataFrame) -> list[bytes]:
        columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in ("id", "url", "payload", "sha1", "first"))
        return [record(None if i is None else int(i), u, p, s, None if f is None else int(f), date) for i, u, p, s, f in zip(*columns)]

    share = min(1.0, SAMPLE_RECORDS / max(pages.count(), 1))
    typical = rows.sample(share, seed=1).filter(F.octet_length("payload").between(1, SAMPLE_BYTES))
    sample = typical.withColumn("first", F.lit(None).cast("long")).toPandas()
    shared = spark.sparkContext.broadcast(learn_dictionary(records(sample)))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        framer = Framer(shared.value)
        begun = not shared.value
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                if not begun:
                    begun = True
                    packed = Framer(None).frame(shared.value)
                    yield pd.DataFrame({"frame": [DICTIONARY_MARK + len(packed).to_bytes(4, "little") + packed]})
                yield pd.DataFrame({"frame": [framer.frame(r) for r in records(batch.iloc[at : at + TOGETHER])]})

    # Stored, so that its size is known when it meets the payloads: a small table spares them the shuffle.
    rows = rows.join(stored(_revisits(rows, smallest), "revisits"), ["id", "sha1"], "left")
    frames = rows.select("id", "url", "payload", "sha1", "first").mapInPandas(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", LINE_END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of :func:`write_archives`, see :func:`parse` for the columns.

    Archives of several writes may lie in one folder: each frame names the
    dictionary it needs, and there is one for each write.
    """
    frames = spark.read.option("lineSep", LINE_END).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MARK)
    unpacked = [zstandard.decompress(bytes(row.frame[8:])) for row in frames.filter(leading).distinct().collect()]
    shared = spark.sparkContext.broadcast(unpacked)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionaries = map(zstandard.ZstdCompressionDict, shared.value)
        decoders = {d.dict_id(): zstandard.ZstdDecompressor(dict_data=d) for d in dictionaries}
        decoders[0] = zstandard.ZstdDecompressor()
        names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch["frame"].iloc[at : at + TOGETHER]
                found = [parse(decoders[zstandard.get_frame_parameters(f).dict_id].decompress(f)) for f in some]
                yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.filter(~leading).mapInPandas(
        unpack,
        "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary",
    )
