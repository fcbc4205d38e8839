"""Store token ids as fixed-length sequences in Arrow IPC files for random access during training.

A store is a directory of shards and a manifest. Each shard holds a range of documents in two files:

- ``<name>.tokens.arrow``: batches of ``input_ids`` and ``attention_mask``, both fixed-size lists.
  Documents are packed across sequence boundaries, and only a shard's last sequence is padded.
- ``<name>.documents.arrow``: each document's ``doc_id``, ``offset`` in the shard and ``n_tokens``.

Files are uncompressed and all batches but the last have the same size, so any sequence can be
located from its index and read zero-copy from the memory-mapped file. Each task attempt writes to a
unique file name. The manifest is written last and lists only the attempts that Spark accepted, so
orphaned files from a lost executor are never read.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from swipesift.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    pack,
    slice_text_batches,
)
from swipesift.llm.documents import select_keyed_texts
from swipesift.llm.shared_files import create_file, open_file
from swipesift.llm.tokenizer import (
    TextEncoder,
    WordTokenizer,
    broadcast_with_cloudpickle,
)
from swipesift.sources import files
from swipesift.sources.files import generate_unique_name

_MANIFEST = "manifest.json"
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "offset", "n_tokens"], pa.int64())
)


@dataclass(frozen=True)
class Packing:
    """Sequence packing settings. ``end_id`` is appended to each document, and padding is masked."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256

    @property
    def batch_tokens(self) -> int:
        return self.sequence_length * self.batch_sequences

    def batch(self, ids: np.ndarray) -> pa.RecordBatch:
        padded = np.pad(
            ids, (0, -len(ids) % self.sequence_length), constant_values=self.pad_id
        )
        columns = padded, np.arange(len(padded)) < len(ids)
        arrays = [
            pa.FixedSizeListArray.from_arrays(flat, self.sequence_length)
            for flat in columns
        ]
        return pa.record_batch(arrays, names=["input_ids", "attention_mask"])


@dataclass(frozen=True)
class Shard:
    """The base name of a shard's two files, with its global token and sequence offsets."""

    name: str
    first_token: int
    first_sequence: int


def _write_shard(
    batches: Iterable[pa.RecordBatch], path: str, encoder: TextEncoder, packing: Packing
) -> int:
    """Stream text batches into a shard's token and document files and return its token count."""
    buffer = np.empty(0, encoder.tokenizer.id_type)
    n_tokens = 0
    with (
        create_file(f"{path}.tokens.arrow") as token_file,
        create_file(f"{path}.documents.arrow") as doc_file,
        pa.ipc.new_file(token_file, packing.batch(buffer).schema) as token_writer,
        pa.ipc.new_file(doc_file, _DOCUMENTS_SCHEMA) as doc_writer,
    ):
        for batch in slice_text_batches(batches):
            encoded = encoder.encode(batch["text"])
            list_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), list_offsets[1:], packing.end_id)
            sizes = np.diff(list_offsets).astype(np.int64) + 1
            offsets = n_tokens + sizes_to_offsets(sizes)[:-1]
            doc_writer.write_batch(
                pa.record_batch([batch["doc_id"], offsets, sizes], _DOCUMENTS_SCHEMA)
            )
            buffer, n_tokens = np.concatenate([buffer, ids]), n_tokens + len(ids)
            while len(buffer) >= packing.batch_tokens:
                full_batch, buffer = np.split(buffer, [packing.batch_tokens])
                token_writer.write_batch(packing.batch(full_batch))
        if len(buffer):
            token_writer.write_batch(packing.batch(buffer))
    return n_tokens


@dataclass(frozen=True)
class TokenStore:
    """A committed store. It holds no SparkSession, so it can be passed to a training process."""

    folder: str
    packing: Packing
    shards: tuple[Shard, ...]
    n_tokens: int
    n_sequences: int

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, tokenizer: WordTokenizer, packing: Packing
    ) -> "TokenStore":
        """Tokenize ``(doc_id, text)`` rows in ascending id order into a new shared directory.

        Each row is one document regardless of length; null or blank text yields only ``end_id``.
        Null ids sort last, ties are broken by text hash, and duplicate rows are preserved. At most
        one shard is written per shuffle partition.
        """
        spark = docs.sparkSession
        if files.exists(spark, f"{folder}/{_MANIFEST}"):
            raise FileExistsError(f"{folder} already holds a token store")
        base_uri = files.qualify_path(spark, folder)
        encoder_bc = broadcast_with_cloudpickle(spark, TextEncoder(tokenizer))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                shard_id = TaskContext.get().partitionId()
                name = f"shard-{shard_id:06d}-{generate_unique_name()}"
                all_batches = chain([first_batch], batches)
                path = f"{base_uri}/{name}"
                n_tokens = _write_shard(all_batches, path, encoder_bc.value, packing)
                yield pa.record_batch(
                    {"number": [shard_id], "name": [name], "n_tokens": [n_tokens]}
                )

        # The last key lets duplicate rows span range partitions; their order does not matter.
        sort_keys = asc_nulls_last("doc_id"), "text_hash", "origin"
        keyed_df = select_keyed_texts(docs, spark_partition_id().alias("origin"))
        partitioned_df = keyed_df.repartitionByRange(*sort_keys)
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
            "doc_id", "text"
        )
        shards_df = sorted_df.mapInArrow(
            write_partition, "number long, name string, n_tokens long"
        )
        sizes = {shard.name: shard.n_tokens for shard in sorted(shards_df.collect())}
        manifest = {"packing": asdict(packing), "shards": list(sizes.items())}
        files.write_record(spark, f"{folder}/{_MANIFEST}", manifest)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        manifest = files.read_json(spark, f"{folder}/{_MANIFEST}")
        packing = Packing(**manifest["packing"])
        sizes = dict(manifest["shards"])
        token_offsets = list(accumulate(sizes.values(), initial=0))
        seq_counts = (-(-size // packing.sequence_length) for size in sizes.values())
        seq_offsets = list(accumulate(seq_counts, initial=0))
        shards = tuple(map(Shard, sizes, token_offsets, seq_offsets))
        return cls(
            files.qualify_path(spark, folder),
            packing,
            shards,
            token_offsets[-1],
            seq_offsets[-1],
        )

    def _reader(self, shard: Shard, file_type: str) -> pa.RecordBatchFileReader:
        return pa.ipc.open_file(
            open_file(f"{self.folder}/{shard.name}.{file_type}.arrow")
        )

    def sequence(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return one sequence's token ids and attention mask as views into the file."""
        if not 0 <= index < self.n_sequences:
            raise IndexError(f"the store has {self.n_sequences} sequences")
        shard = self.shards[
            bisect_right(self.shards, index, key=lambda s: s.first_sequence) - 1
        ]
        batch_idx, row_idx = divmod(
            index - shard.first_sequence, self.packing.batch_sequences
        )
        batch = self._reader(shard, "tokens").get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )

    def _shard_documents(
        self, shard: Shard, as_bytes: bool
    ) -> Iterator[pa.RecordBatch]:
        token_reader = self._reader(shard, "tokens")
        doc_reader = self._reader(shard, "documents")
        stride = self.packing.batch_tokens
        for docs in map(doc_reader.get_batch, range(doc_reader.num_record_batches)):
            starts = docs["offset"].to_numpy()
            offsets = sizes_to_offsets(docs["n_tokens"].to_numpy())
            batch_ids = range(
                starts[0] // stride, (starts[0] + offsets[-1] - 1) // stride + 1
            )
            flat = pa.concat_arrays(
                [token_reader.get_batch(i)["input_ids"].values for i in batch_ids]
            )
            ids = to_list_array(
                offsets, flat.slice(starts[0] % stride, offsets[-1]).cast(pa.int32())
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "start": shard.first_token + starts,
                    "ids": pack(ids) if as_bytes else ids,
                }
            )

    def documents(self, spark: SparkSession, as_bytes: bool = False) -> DataFrame:
        """Read each document as ``doc_id``, ``start`` (its global token offset) and ``ids``.

        With ``as_bytes``, ``ids`` is a binary value of little-endian 32-bit integers, not an array.
        """

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_idx in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from self._shard_documents(self.shards[shard_idx], as_bytes)

        shard_indices_df = spark.range(
            len(self.shards), numPartitions=max(1, len(self.shards))
        )
        ids_type = "binary" if as_bytes else "array<int>"
        return shard_indices_df.mapInArrow(
            read_shards, f"doc_id long, start long, ids {ids_type}"
        )
