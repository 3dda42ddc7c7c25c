"""Address rows by their physical location and attach results to them without shuffling their text.

Ids may be null or duplicated, but a row's file and row index are unique and stable across reads and retries.
Operators compute on narrow tables of these addresses. The resulting annotations are bucketed by address and written
to the shared scratch directory, where each task of the next scan looks up the annotations for its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin import files
from tocsin.functions.evaluation import with_pushdown_barrier
from tocsin.scratch import materialize, new_scratch_path

_POSITION_BITS = 36

# Each bucket (a "shelf" partition) covers 2**_BUCKET_BITS consecutive rows, which bounds what a task loads at once.
_BUCKET_BITS = 16

# Broadcast the base addresses (16 bytes each) for up to this many files. Above that, use a regular join.
_MAX_BROADCAST_FILES = 1 << 23


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


@dataclass(frozen=True)
class AddressedTable:
    """An input DataFrame with an extra column holding each row's address."""

    rows: DataFrame
    address: str

    @classmethod
    def of(cls, docs: DataFrame) -> AddressedTable:
        """Add row addresses. The input is materialized first unless it is a Parquet scan, optionally filtered and projected."""
        if not _is_parquet_scan(docs):
            docs = materialize(docs)
        metadata = docs.metadataColumn("_metadata")
        address_col = unique_column_name(docs, "_row")
        file_col = unique_column_name(docs, "_file")
        paths = docs.select(metadata["file_path"].alias("path")).distinct()
        base_address = F.shiftleft(
            F.row_number().over(Window.orderBy("path")).cast("long"), _POSITION_BITS
        )
        file_addresses = materialize(
            paths.select(
                F.xxhash64("path").alias(file_col), base_address.alias(address_col)
            )
        )
        if len(docs._jdf.inputFiles()) <= _MAX_BROADCAST_FILES:
            file_addresses = F.broadcast(file_addresses)
        position_col = unique_column_name(docs, "_position")
        indexed = docs.withColumns(
            {
                file_col: F.xxhash64(metadata["file_path"]),
                position_col: metadata["row_index"],
            }
        )
        rows = indexed.join(file_addresses, file_col).withColumn(
            address_col, F.col(address_col) + F.col(position_col)
        )
        return cls(rows.drop(file_col, position_col), address_col)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the address, aliased as ``row``, and the given columns."""
        return self.rows.select(F.col(self.address).alias("row"), *columns)

    def noted(self, annotations_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Like :meth:`select`, but keep only rows matching ``annotations_df`` on ``row`` and append its other columns."""
        annotated, annotation_col = self._with_notes(annotations_df)
        fields = (
            F.col(annotation_col)[name].alias(name)
            for name in annotations_df.drop("row").columns
        )
        return AddressedTable(
            annotated.where(F.col(annotation_col).isNotNull()), self.address
        ).select(*columns, *fields)

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the input rows whose address is not in ``excluded.row``."""
        annotated, annotation_col = self._with_notes(excluded.select("row"))
        return annotated.where(F.col(annotation_col).isNull()).drop(
            self.address, annotation_col
        )

    def annotate(
        self,
        annotations_df: DataFrame,
        build_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Add the columns from ``build_columns(annotation)`` to the input, replacing any with the same name.

        ``annotations_df`` must be unique on ``row``. An annotation is a struct of its other columns, or null if unmatched.
        """
        annotated, annotation_col = self._with_notes(annotations_df)
        return annotated.withColumns(build_columns(F.col(annotation_col))).drop(
            self.address, annotation_col
        )

    def _with_notes(self, annotations_df: DataFrame) -> tuple[DataFrame, str]:
        """Attach an annotation column, falling back to a join if Arrow can't open the scratch directory."""
        spark = self.rows.sparkSession
        annotation_col = unique_column_name(self.rows, "_note")
        packed = annotations_df.select(
            "row",
            F.struct(*annotations_df.drop("row").columns or [F.lit(True)]).alias(
                "note"
            ),
        )
        scratch_dir = new_scratch_path(spark, "notes")
        files.make_directory(spark, scratch_dir)
        uri = files.qualify_path(spark, scratch_dir).replace("s3a://", "s3://", 1)
        if not _arrow_sees(uri):
            return (
                self.rows.join(
                    materialize(packed.toDF(self.address, annotation_col)),
                    self.address,
                    "left",
                ),
                annotation_col,
            )
        bucketed = packed.withColumn(
            "shelf", F.shiftright("row", _BUCKET_BITS)
        ).repartition("shelf")
        bucketed.write.partitionBy("shelf").parquet(f"{scratch_dir}/shelves")
        _write_manifest(f"{uri}/shelves")
        lookup_udf = _make_annotation_reader(
            f"{uri}/shelves", packed.schema.toNullable()
        )
        return (
            with_pushdown_barrier(self.rows, annotation_col, lookup_udf(self.address)),
            annotation_col,
        )


def _is_parquet_scan(docs: DataFrame) -> bool:
    """Return whether each row maps deterministically to a distinct row of a Parquet file."""
    plan = docs._jdf.queryExecution().analyzed()
    source = plan
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    if (
        source.nodeName() != "LogicalRelation"
        or source.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return False
    return (
        plan.deterministic()
        and source.relation().fileFormat().getClass().getSimpleName()
        == "ParquetFileFormat"
    )


def _arrow_sees(uri: str) -> bool:
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _write_manifest(uri: str) -> None:
    """Write a manifest of the bucket partitions so readers can distinguish an empty bucket from lost data."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    names = [
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    ]
    pq.write_table(
        pa.table({"name": pa.array(names, pa.string())}),
        f"{path}/_manifest",
        filesystem=filesystem,
    )


def _make_annotation_reader(uri: str, schema: StructType):
    """Build an Arrow UDF that looks up annotations by address. The UDF raises if a bucket it needs has been lost."""
    arrow_schema = to_arrow_schema(schema)

    def lookup_annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            raise FileNotFoundError(
                f"{uri} must be in a folder that every executor can reach"
            )

        read_table = partial(
            pq.read_table, filesystem=filesystem, partitioning=None, use_threads=False
        )
        manifest = read_table(f"{path}/_manifest")["name"]

        @lru_cache(maxsize=1)
        def load_bucket(bucket_id: int) -> pa.Table:
            if pc.index(manifest, name := f"shelf={bucket_id}").as_py() < 0:
                return arrow_schema.empty_table()
            if not len(table := read_table(f"{path}/{name}", schema=arrow_schema)):
                raise FileNotFoundError(f"the notes in {uri}/{name} are gone")
            return table

        for addresses in batches:
            start = 0
            bucket_runs = pc.run_end_encode(pc.shift_right(addresses, _BUCKET_BITS))
            for bucket_id, stop in zip(
                bucket_runs.values.to_pylist(), bucket_runs.run_ends.to_pylist()
            ):
                bucket = load_bucket(bucket_id)
                yield bucket["note"].take(
                    pc.index_in(addresses[start:stop], bucket["row"])
                ).combine_chunks()
                start = stop

    return F.arrow_udf(lookup_annotations, schema["note"].dataType)
