"""Label table rows using a join that is too large to broadcast, shuffling only their keys.

The join's only payload is each row's file id and row index. The result is encoded as bitmaps with one bit per row,
which can be broadcast to a second scan even when the keys themselves far exceed the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    getbit,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_element_at,
    when,
)

from tarnhouse.functions.logic import case_when, named
from tarnhouse.operators.joins import MAX_BROADCAST_BYTES, lookup
from tarnhouse.operators.staging import stage
from tarnhouse.tables.versions import (
    FOLDER,
    ROW_INDEX,
    FileSet,
    VersionedFolder,
    get_data_folder,
)

LABEL = "_label"

_PATH = "_in_path"
_FILE_NO = "_in_file"
_BLOCK = "_in_block"
_WORD = "_in_word"
_BIT = "_at_bit"
_MASKS = "_masks"
# A word is the bitmask for 64 consecutive rows. A block spans 64 words and stores only the non-zero ones.
_BYTES_PER_WORD, _BYTES_PER_BLOCK = 16, 192


class LabelledRows:
    """A bitmap index of the rows in ``files`` selected by ``label_fn``, which must set ``LABEL`` to one of ``labels``.

    ``rows_per_folder`` holds the labelled row counts. ``in_place`` is true if the rows can be read without a shuffle.
    """

    def __init__(
        self,
        storage: VersionedFolder,
        files: FileSet,
        label_fn: Callable[[DataFrame], DataFrame],
        labels: Sequence[str],
    ):
        self._storage = storage
        self._files = files
        self._labels = labels
        paths_df = (
            storage.scan(files)
            .select(col("_metadata.file_path").alias(_PATH))
            .distinct()
        )
        # Safe to broadcast: this is no larger than the file listing Spark already holds to plan the scan.
        self._numbers = broadcast(
            stage(paths_df.withColumn(_FILE_NO, monotonically_increasing_id()), "files")
        )
        self._blocks = stage(self._packed(label_fn(self._placed(files))), "labels")
        blocks_by_folder = lookup(self._blocks, self._numbers, _FILE_NO).groupBy(
            get_data_folder(col(_PATH)).alias(FOLDER)
        )
        folder_stats = sorted(
            blocks_by_folder.agg(F.sum("rows"), F.sum("bytes")).collect()
        )
        self.rows_per_folder = {
            folder: row_count for folder, row_count, _ in folder_stats
        }
        self.in_place = (
            sum(size_bytes for *_, size_bytes in folder_stats) <= MAX_BROADCAST_BYTES
        )
        if unexpected_folders := set(self.rows_per_folder) - set(files.folders):
            raise LookupError(
                f"Rows came from unlisted folders: {sorted(unexpected_folders)}"
            )

    def read(self) -> DataFrame:
        """Read all rows from folders that contain labelled rows, adding ``LABEL`` (null for unlabelled rows)."""
        affected_files = self._files.with_folders(self.rows_per_folder)
        if not affected_files.folders:
            return self._storage.scan(affected_files).withColumn(
                LABEL, lit(None).cast("string")
            )
        bitmaps_df = self._blocks.select(_FILE_NO, _BLOCK, _MASKS)
        indexed_df = self._placed(affected_files).withColumns(_bit_address())
        joined_df = lookup(
            indexed_df,
            broadcast(bitmaps_df) if self.in_place else bitmaps_df,
            [_FILE_NO, _BLOCK],
        )
        label_expr = case_when(
            (
                getbit(try_element_at(col(_MASKS)[index], col(_WORD)), col(_BIT)) == 1,
                label,
            )
            for index, label in enumerate(self._labels)
        )
        return joined_df.select(
            *map(named, affected_files.schema.names), label_expr.alias(LABEL)
        )

    def _placed(self, files: FileSet) -> DataFrame:
        position_columns = {
            _PATH: col("_metadata.file_path"),
            ROW_INDEX: col("_metadata.row_index"),
        }
        return lookup(
            self._storage.scan(files).withColumns(position_columns),
            self._numbers,
            _PATH,
        ).drop(_PATH)

    def _packed(self, labelled_df: DataFrame) -> DataFrame:
        bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), col(_BIT)))
        words_df = (
            labelled_df.withColumns(_bit_address())
            .groupBy(_FILE_NO, _BLOCK, _WORD, LABEL)
            .agg(bitmask.alias("bits"))
        )
        map_entries = (
            collect_list(when(col(LABEL) == label, struct(_WORD, "bits")))
            for label in self._labels
        )
        return words_df.groupBy(_FILE_NO, _BLOCK).agg(
            array(*map(map_from_entries, map_entries)).alias(_MASKS),
            F.sum(bit_count("bits")).alias("rows"),
            (count("*") * _BYTES_PER_WORD + _BYTES_PER_BLOCK).alias("bytes"),
        )


def _bit_address() -> dict[str, Column]:
    row_index = col(ROW_INDEX)
    return {
        _BLOCK: shiftright(row_index, 12),
        _WORD: shiftright(row_index, 6),
        _BIT: (row_index % 64).cast("int"),
    }
