"""Token ids of documents in compressed frames that can be read one by one.

Each document's ids are compressed on their own with a zstandard dictionary trained on the ids of
a sample, so short documents stay small. A store is a folder of two Parquet tables written by Spark:
``dictionary`` and ``segments``. A segment holds the frames of consecutive documents end to end,
their ids and offsets, and the hash of the dictionary they need; reading a document takes one
segment row and decompresses one frame.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabfit.llm.staging import stored
from tabfit.session import ship_package

#: The dictionary is trained on at most this many documents, none of more than SAMPLE_CHARS characters.
SAMPLE, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 20_000, 64 << 10
#: Documents in a shard (one after the other in id order), and the most bytes and documents in a segment.
SHARD, SEGMENT_BYTES, SEGMENT_DOCS = 4000, 4 << 20, 1000
#: Bytes of text encoded at a time, different chunks handed to the library at a time, and what stands between them.
SLICE, TOGETHER, MARK = 16 << 20, 50_000, "|"
#: Words that are one piece however they are normalised.
COMMON = "^[A-Za-z\u00df-\u00f6\u00f8-\u00ff]+$"
SEGMENT = "shard int, dictionary string, doc_ids array<bigint>, starts array<bigint>, sizes array<bigint>, offsets array<bigint>, frames binary"


class _Encoder:
    """Ids of texts as little-endian 32-bit integers.

    If the vocabulary cuts texts by a pattern whose pieces hold no white space, what stands between spaces can be
    encoded on its own. Each different chunk of a batch is then encoded once. The library gets many at a time with
    MARK between them, whose id says where the next one begins. Words of common letters are pieces already and skip
    the library's search for pieces.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)
        cuts = _steps(steps["pre_tokenizer"], "pretokenizers")
        changes = [s["pattern"].get("Regex") if s["type"] == "Replace" else s["type"] for s in _steps(steps["normalizer"], "normalizers")]
        pattern = cuts[0]["pattern"].get("Regex", "") if cuts and cuts[0]["type"] == "Split" and cuts[0]["invert"] else ""
        mark = _ids(self.tokenizer, [MARK])[0]
        apart = regex.findall(pattern, f"a.\n{MARK} b{MARK}") == ["a", ".", MARK, "b", MARK]
        self.mark = mark[0] if apart and len(mark) == 1 and {"NFC", "Lowercase", r"\s+"}.issuperset(changes) else None
        if self.mark is not None:
            steps["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *cuts[1:]]}
            steps["normalizer"] = {"type": "Lowercase"} if "Lowercase" in changes else None
        self.words = Tokenizer.from_str(json.dumps(steps))
        self.tokenizer.encode_special_tokens = self.words.encode_special_tokens = True

    def encode(self, texts: pa.Array, end: bytes) -> list[bytes]:
        """The ids of each text, followed by ``end``."""
        if self.mark is None:
            return [ids.tobytes() + end for ids in _ids(self.tokenizer, texts.to_pylist())]
        marked = pc.match_substring(texts, MARK)
        whole = iter(_ids(self.tokenizer, texts.filter(marked).to_pylist()))
        parted = self._by_chunk(texts.filter(pc.invert(marked)))
        return [(next(whole).tobytes() if m else next(parted)) + end for m in marked.to_pylist()]

    def _by_chunk(self, texts: pa.Array) -> Iterator[bytes]:
        spaced = pc.replace_substring_regex(pc.replace_substring_regex(texts, r"[\t\n\r]", " "), r"(\pL)([.,;:!?]) ", r"\1 \2 ")
        cut = pc.split_pattern(spaced, " ")
        chunks = cut.flatten().dictionary_encode()
        different, which = chunks.dictionary, chunks.indices.to_numpy()
        common = pc.match_substring_regex(different, COMMON).to_numpy(zero_copy_only=False)
        sizes, starts, ids, total = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64), [np.zeros(0, "<u4")], 0
        for tokenizer, rows in ((self.words, np.flatnonzero(common)), (self.tokenizer, np.flatnonzero(~common))):
            for at in range(0, len(rows), TOGETHER):
                few = rows[at : at + TOGETHER]
                found = _ids(tokenizer, [f" {MARK} ".join([*different.take(pa.array(few)).to_pylist(), ""])])[0]
                marks = np.flatnonzero(found == self.mark)
                sizes[few] = np.diff(marks, prepend=-1) - 1
                starts[few] = total + marks - sizes[few]
                total += len(found)
                ids.append(found)
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = np.concatenate(ids)[np.repeat(starts[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        for low, high in zip(bounds, bounds[1:], strict=False):
            yield data[low:high].tobytes()


def _steps(part: dict | None, name: str) -> list[dict]:
    """The steps of a part of a tokenizer's definition, which may be missing or a single one."""
    return (part or {name: []}).get(name, [part])


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about SLICE bytes of text, or of one longer text."""
    group = np.cumsum(pc.binary_length(batch.column(column)).to_numpy().astype(np.int64)) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        if low < high:
            yield batch.slice(low, high - low)


_ENCODERS: dict[int, _Encoder] = {}


def _encoder(definition: str) -> _Encoder:
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = _Encoder(definition)
    return _ENCODERS[key]


def _trained(samples: list[bytes]) -> bytes:
    """A dictionary for ``samples``; too few to learn from give one that just holds them."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the store under ``path`` in ascending id order.

    A null text counts as empty, so its document is just ``end_id``. Repeated rows are all kept,
    next to each other. Ids must be integers; documents without id come first. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for rows in _slices(batch, 1):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(encoder.encode(rows.column(1), end), pa.binary())], names=["id", "ids"])

    picked = own.select("id").orderBy(F.xxhash64("id")).limit(SAMPLE).distinct()
    sample = own.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(picked), "id").mapInArrow(ids, "id bigint, ids binary")
    dictionary = _trained([bytes(r.ids) for r in sample.limit(2 * SAMPLE).select("ids").orderBy("ids").collect()])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").write.parquet(f"{path}/dictionary")

    shards = max(1, -(-own.select("id").count() // SHARD))
    bounds = np.array(own.select("id").approxQuantile("id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else [])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in ids(batches):
            shard = np.searchsorted(bounds, batch.column(0).fill_null(-(2**63)).to_numpy(), "right").astype(np.int32)
            frames = pa.array([press.compress(x) for x in batch.column(1).to_pylist()], pa.binary())
            sizes = pa.array([len(x.as_buffer()) // 4 for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(shard), batch.column(0), sizes, frames], names=["shard", "id", "size", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, start, total = None, [], 0, 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if held and (row[0] != shard or total > SEGMENT_BYTES or len(held) == SEGMENT_DOCS):
                    yield _segment(shard, name, held, start)
                    start, held, total = start + sum(r[2] for r in held), [], 0
                if row[0] != shard:
                    shard, start = row[0], 0
                held.append(row)
                total += len(row[3])
        if held:
            yield _segment(shard, name, held, start)

    frames = own.mapInArrow(compress, "shard int, id bigint, size bigint, frame binary")
    ordered = frames.repartitionById(shards, "shard").sortWithinPartitions("shard", "id", "frame")
    ordered.mapInArrow(pack, SEGMENT).write.parquet(f"{path}/segments")


def _segment(shard: int, dictionary: str, rows: list[tuple], start: int) -> pa.RecordBatch:
    sizes, frames = [r[2] for r in rows], [r[3] for r in rows]
    starts = np.cumsum([start, *sizes[:-1]]).tolist()
    offsets = np.cumsum([0, *map(len, frames)]).tolist()
    many = pa.list_(pa.int64())
    columns = [pa.array([shard], pa.int32()), pa.array([dictionary]), *(pa.array([x], many) for x in ([r[1] for r in rows], starts, sizes, offsets)), pa.array([b"".join(frames)], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "dictionary", "doc_ids", "starts", "sizes", "offsets", "frames"])


def read_store(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids (32-bit, little-endian).

    With ``only``, just the frames of these documents are decompressed.
    """
    ship_package(spark)
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    dictionaries = {r.dictionary: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    wanted = None if only is None else set(only)
    if only is not None:
        segments = segments.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, only)).cast("array<bigint>")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in dictionaries.items()}
        for batch in batches:
            for i in range(len(batch)):
                shard, name, ids, starts, sizes, offsets = (batch.column(c)[i].as_py() for c in range(6))
                frames = memoryview(batch.column(6)[i].as_buffer())
                at = [k for k, doc in enumerate(ids) if wanted is None or doc in wanted]
                for few in (at[j : j + 100] for j in range(0, len(at), 100)):
                    data = [press[name].decompress(frames[offsets[k] : offsets[k + 1]]) for k in few]
                    columns = [pa.array([shard] * len(few), pa.int32()), *(pa.array([x[k] for k in few], pa.int64()) for x in (ids, starts, sizes)), pa.array(data, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "inside", "n_tokens", "ids"])

    each = spark.read.schema(SEGMENT).parquet(f"{path}/segments").select("shard", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(each.groupBy("shard").agg(F.sum("size").alias("size")).select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")), "token-store-shards")
    found = segments.mapInArrow(expand, "shard int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")
    return found.join(bases, "shard").select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids")
