"""Store a tokenized corpus as flat binary files that a training job can memory-map.

Each range of document ids is one shard, made up of three headerless little-endian files:

``<name>.tokens``   concatenated token ids, as uint16 if the vocabulary fits and otherwise uint32
``<name>.offsets``  uint64 start offset of each document in the shard, plus the end offset of the last
``<name>.docs``     int64 document ids; null ids sort first and are omitted from this file

The ``manifest`` Parquet table lists each shard with its ``base``, the number of tokens in all earlier
shards. Every task attempt writes to a unique name and the manifest is written last, so orphaned files
from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.llm.arrays import iter_run_slices
from premium_ledger.llm.frames import select_id_and_text, spread
from premium_ledger.llm.tokens import serialize_token_ids, broadcast_encoder
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.session import pin

SHARD_SCHEMA = "shard int, name string, id_bytes int, n_docs long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")
TOKENS_PER_BATCH = 1 << 20


def _locate(folder: str) -> tuple[FileSystem, str]:
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), parts.path
    return FileSystem.from_uri(folder)


@dataclass(frozen=True)
class Shard:
    """The arrays of one shard. ``shard[i]`` returns the token ids of its ``i``-th document."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def open(cls, folder: str, name: str, id_bytes: int) -> "Shard":
        """Memory-map a shard, or read it into memory if the filesystem does not support mapping."""
        filesystem, path = _locate(folder)

        def load_array(suffix: str, dtype: np.dtype | str) -> np.ndarray:
            with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        offsets = load_array("offsets", OFFSET_TYPE)
        non_null_ids = pa.array(load_array("docs", DOC_ID_TYPE))
        null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
        return cls(
            load_array("tokens", f"<u{id_bytes}"),
            offsets,
            pa.concat_arrays([null_ids, non_null_ids]),
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, place: int) -> np.ndarray:
        return self.tokens[self.offsets[place] : self.offsets[place + 1]]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode every ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new and accessible to all executors. At most one shard is written per shuffle
    partition. A null or empty text is encoded as just ``end_id``, and there is no length limit. Null ids
    sort first, duplicate rows are all written, and ties on ``doc_id`` are broken by a hash of the text.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        filesystem, path = _locate(folder)
        filesystem.create_dir(path)
        with (
            filesystem.open_output_stream(f"{path}/{name}.tokens") as token_file,
            filesystem.open_output_stream(f"{path}/{name}.offsets") as offset_file,
            filesystem.open_output_stream(f"{path}/{name}.docs") as doc_file,
        ):
            offset_file.write(np.zeros(1, OFFSET_TYPE))
            for doc_ids, token_ids, offsets in encoder.encode_batches(batches):
                token_file.write(token_ids)
                offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
                doc_file.write(doc_ids.drop_null().to_numpy().astype(DOC_ID_TYPE))
                n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
        yield pa.record_batch(
            {
                "shard": np.int32([shard_id]),
                "name": [name],
                "id_bytes": np.int32([encoder.id_type.itemsize]),
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = pin(sorted_docs.mapInArrow(write_shard, SHARD_SCHEMA)).filter(
        F.col("n_docs") > 0
    )
    manifest = with_running_aggregates(
        shards, ["shard"], sums={"base": F.col("n_tokens")}
    ).drop("position")
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, base long").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of the width stored in the files.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(folder, entry["name"], entry["id_bytes"])
            for block in iter_run_slices(shard.offsets[:-1] // TOKENS_PER_BATCH):
                offsets = shard.offsets[block.start : block.stop + 1].astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[block],
                        "start": entry["base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": serialize_token_ids(
                            shard.tokens[offsets[0] : offsets[-1]], offsets - offsets[0]
                        ),
                    }
                )

    return spread(read_manifest(spark, folder)).mapInArrow(read_shards, DOCUMENT_SCHEMA)
