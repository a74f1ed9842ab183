"""Read and write token ids as flat binary files that a trainer can memory-map.

Each shard of consecutive documents consists of three files:

- ``shard-N.tokens``: concatenated token ids, as little-endian unsigned integers of 2 or 4 bytes.
- ``shard-N.offsets``: each document's start offset plus the final end offset, counted in tokens,
  as little-endian unsigned 64-bit integers.
- ``shard-N.documents``: the document ids, as an Arrow stream.

The Parquet table ``manifest`` is written last and lists the shards. Its ``first_token`` and
``first_document`` columns are prefix sums of the shard sizes, which gives each document a global
offset without any coordination between write tasks.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from meterhouse.llm.columns import document_key, sanitize_text
from meterhouse.llm.kernels import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_partitions,
    lengths_to_offsets,
    read_vocabulary_file,
    slice_batch,
)
from meterhouse.sources import filesystem

WORD_CACHE_BYTES = 32 << 20

_SUFFIXES = ("tokens", "offsets", "documents")
_WORDS_PER_CALL = 512
# Each slice scans the entire word cache, so slices must be large to amortize the cost.
_SLICE_BYTES = 8 << 20
_WORD_CACHE = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_WORD_PROBE = "It's 42  Words,\ttwo\nlines: é \u0301x ΟΔΟΣ (end)."


@dataclass
class TokenEncoder:
    """Encoder that wraps a ``tokenizers`` tokenizer and appends an end-of-document token.

    Attributes:
        definition: The content of the tokenizer's JSON file.
        end_id: The token id appended to each document.
        by_word: Encode each distinct word once, which is several times faster. It gives the same
            ids only if the tokenizer splits on whitespace and discards it.
        specials_as_text: Encode special token strings in the input as ordinary text.
    """

    definition: bytes
    end_id: int
    by_word: bool = False
    specials_as_text: bool = False

    def __post_init__(self) -> None:
        self._cache = _WORD_CACHE.empty_table()

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int, **options: bool
    ) -> "TokenEncoder":
        """Load the tokenizer file on the driver so that executors don't need access to it."""
        encoder = cls(read_vocabulary_file(spark, path), end_id, **options)
        if not 0 <= end_id < 2**31:
            raise ValueError("end_id must be a token id")
        per_word_ids = b"".join(map(encoder._packed, _WORD_PROBE.split()))
        if encoder.by_word and per_word_ids != encoder._packed(_WORD_PROBE):
            raise ValueError(
                f"{path} encodes white space, so it can't be applied word by word"
            )
        return encoder

    def __reduce__(self) -> tuple:
        return type(self), (
            self.definition,
            self.end_id,
            self.by_word,
            self.specials_as_text,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest supported dtype that fits every token id."""
        max_id = max(self.end_id, *self._tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def _packed(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.id_type).tobytes()

    def _packed_words(self, words: Sequence[str]) -> pa.Array:
        """Return each word's packed token ids, using one tokenizer call to reduce overhead."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        word_offsets = np.searchsorted(
            token_starts, lengths_to_offsets([len(word) + 1 for word in words])
        )
        return to_binary_array(
            word_offsets * self.id_type.itemsize, np.array(encoding.ids, self.id_type)
        )

    def _packed_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while self._cache.nbytes > WORD_CACHE_BYTES:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self._cache = self._cache.slice(0, len(self._cache) * 3 // 4)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_string())
        cache_indices = pc.index_in(distinct_words, self._cache["word"])
        is_cache_miss = cache_indices.is_null()
        new_words = distinct_words.filter(is_cache_miss)
        new_indices = np.arange(
            len(self._cache), len(self._cache) + len(new_words), dtype=np.int32
        )
        row_indices = pc.replace_with_mask(
            cache_indices, is_cache_miss, new_indices
        ).take(words.indices)

        chunks = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        entries = (
            pa.table([chunk, self._packed_words(chunk.tolist())], schema=_WORD_CACHE)
            for chunk in chunks
        )
        self._cache = pa.concat_tables([self._cache, *entries]).combine_chunks()
        data, word_offsets = flatten_bytes(
            self._cache["ids"].take(row_indices).combine_chunks()
        )
        return data, word_offsets[word_lists.offsets.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        if self.by_word:
            data, offsets = self._packed_by_word(texts)
        else:
            packed = [self._packed(text) for text in texts.to_pylist()]
            data, offsets = flatten_bytes(pa.array(packed, pa.large_binary()))
        offsets = offsets // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), offsets[1:], self.end_id)
        return ids, lengths_to_offsets(np.diff(offsets) + 1)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI that Spark resolves ``folder`` to."""
    fs, hadoop_path = filesystem.resolve(spark, folder)
    return fs.resolvePath(hadoop_path).toString()


def _resolve_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    if urlparse(folder).scheme == "file":
        return arrow_fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, folder: str
) -> Iterator[list]:
    """Stream one sorted partition to its shard files and yield its manifest row.

    Each task attempt writes its own temporary files and renames them on completion. All attempts
    write identical bytes, so the write is idempotent regardless of which fail or finish last.
    """
    chunks = (
        chunk for batch in batches for chunk in slice_batch(batch.columns, _SLICE_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}"
    temp_prefix = f"{root}/.{name}-{uuid.uuid4().hex}"
    schema = pa.schema([("id", first_chunk[1].type)])
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(fs.open_output_stream(f"{temp_prefix}.{suffix}"))
            for suffix in _SUFFIXES
        )
        document_writer = stack.enter_context(pa.ipc.new_stream(documents_file, schema))
        offsets_file.write(np.zeros(1, "<u8"))
        for texts, document_ids in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode(texts)
            tokens_file.write(token_ids)
            offsets_file.write((offsets[1:] + n_tokens).astype("<u8"))
            document_writer.write_batch(pa.record_batch([document_ids], schema=schema))
            n_documents += len(texts)
            n_tokens += len(token_ids)
            pa.default_memory_pool().release_unused()
    for suffix in _SUFFIXES:
        fs.move(f"{temp_prefix}.{suffix}", f"{root}/{name}.{suffix}")
    yield [
        first_chunk[1][:1],
        [shard_id],
        [name],
        [encoder.id_type.itemsize],
        [n_documents],
        [n_tokens],
    ]


def write_token_files(
    docs: DataFrame,
    encoder: TokenEncoder,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and write them in ascending id order to a new or empty shared folder.

    Texts are range-partitioned by id in one shuffle, and each partition becomes a shard. Returns
    the manifest: ``shard``, ``name``, ``first_id``, ``id_bytes``, ``n_documents``, ``n_tokens``,
    ``first_document`` and ``first_token``. Empty input produces an empty manifest.

    Null or empty text is encoded as just the end-of-document token, and text is never truncated.
    Null ids sort last, ties on id are broken deterministically by content, and duplicate rows are
    preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.first_entry_name(spark, folder) is not None:
        raise FileExistsError(f"{folder} isn't empty")
    fs, hadoop_path = filesystem.resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    output_uri = _qualify_path(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    sort_key = document_key(id_col, text_col)
    sorted_df = docs.select(
        sanitize_text(text_col).alias("text"), sort_key.alias("key")
    ).select("text", "key.*")
    sorted_df = sorted_df.orderBy(asc_nulls_last("id"), "content").select("text", "id")
    shard_ddl = (
        "shard int, name string, id_bytes int, n_documents bigint, n_tokens bigint"
    )
    first_id_field = StructField("first_id", sorted_df.schema["id"].dataType)
    shards_df = map_partitions(
        sorted_df,
        StructType([first_id_field, *StructType.fromDDL(shard_ddl)]),
        lambda batches: _write_shard(batches, broadcast_encoder.value, output_uri),
    )
    # This window contains only one row per shard.
    cumulative_window = Window.partitionBy("id_bytes").orderBy("shard")
    manifest_df = shards_df.withColumns(
        {
            f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window)
            - col(f"n_{unit}s")
            for unit in ("document", "token")
        }
    )
    manifest_df.write.parquet(f"{output_uri}/manifest")
    return spark.read.parquet(f"{output_uri}/manifest")


def _read_int_array(
    file: pa.NativeFile, kind: str, start: int, count: int
) -> np.ndarray:
    """Read ``count`` integers from index ``start``; zero-copy if the file is memory-mapped."""
    itemsize = np.dtype(kind).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer(count * itemsize), kind, count)


def _read_shard(shard: dict, folder: str, packed: bool) -> Iterator[list]:
    fs, root = _resolve_filesystem(folder)
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(fs.open_input_file(f"{root}/{shard['name']}.{suffix}"))
            for suffix in _SUFFIXES
        )
        if tokens_file.size() != shard["n_tokens"] * shard["id_bytes"]:
            raise ValueError(
                f"{shard['name']}.tokens hasn't the size that the manifest states"
            )
        rows_read = 0
        for batch in pa.ipc.open_stream(documents_file):
            offsets = _read_int_array(
                offsets_file, "<u8", rows_read, len(batch) + 1
            ).astype(np.int64)
            relative_offsets = offsets - offsets[0]
            token_ids = _read_int_array(
                tokens_file, f"<u{shard['id_bytes']}", offsets[0], relative_offsets[-1]
            ).astype("<i4")
            ids_array = (
                to_binary_array(relative_offsets * 4, token_ids)
                if packed
                else to_list_array(relative_offsets, token_ids)
            )
            yield [
                batch["id"],
                offsets[:-1] + shard["first_token"],
                np.diff(offsets),
                ids_array,
            ]
            rows_read += len(batch)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False, id_col: str = "doc_id"
) -> DataFrame:
    """Read a folder of token files in parallel across executors, one row per document.

    Returns ``id_col``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.
    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed``
    is set. Files on a mounted file system are memory-mapped; others use range reads.
    """
    input_uri = _qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{input_uri}/manifest")
    n_shards = (manifest_df.agg(F.max("shard")).first()[0] or 0) + 1
    token_ddl = (
        f"start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    id_field = StructField(id_col, manifest_df.schema["first_id"].dataType)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(shard, input_uri, packed)

    partitioned_df = manifest_df.repartitionById(n_shards, col("shard"))
    return map_partitions(
        partitioned_df,
        StructType([id_field, *StructType.fromDDL(token_ddl)]),
        read_partition,
    )
