"""A snapshot of the service's data: a directory with one ``<name>.parquet`` file or subdirectory per table."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics import schemas
from playlytics.operators.lines import (
    is_line_serializable,
    has_line_break,
    parse_plays,
    play_line,
    with_empty_as_null,
)
from playlytics.operators.messages import decode_messages
from playlytics.sources.catalog_files import get_valid_entries, parse_documents
from playlytics.sources.play_files import Files, PatchedFiles
from playlytics.workspace import observe_metrics, scratch_folder

TABLES = {
    "play_history": schemas.HISTORY,
    "raw_log": schemas.NUMBERED_LINE,
    "live_lines": schemas.NUMBERED_LINE,
    "catalog_lines": schemas.NUMBERED_LINE,
    "play_messages": schemas.TOPIC_RECORD,
    "playlists": schemas.PLAYLIST,
    "playlist_commands": schemas.PLAYLIST_COMMAND,
    "documents": "doc_id bigint, text string",
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """Exposes snapshot tables as batch DataFrames, streams or text files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def history(self) -> DataFrame:
        """Return the plays before the cutoff."""
        return self.table("play_history")

    def live_plays(self) -> DataFrame:
        """Return the well-formed plays of the live slice in the history schema."""
        return parse_plays(self.table("live_lines"))

    def catalog(self) -> DataFrame:
        """Return the valid entries of the catalog export."""
        return get_valid_entries(parse_documents(self.table("catalog_lines")))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with its existing rows as the initial backlog."""
        # The file source requires a directory or a glob. Using a glob also matches a single file.
        return self.spark.readStream.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}[.]parquet"
        )

    def message_stream(self) -> DataFrame:
        """Return the decoded play messages as a stream."""
        return decode_messages(self.stream("play_messages"))

    def line_files(self, name: str, *, ordered: bool = True) -> Files:
        """Export a table of lines to text files."""
        return self._restore(
            name,
            self.table(name),
            F.col("line"),
            has_line_break(F.col("line")),
            ordered,
        )

    def history_files(
        self, *, ordered: bool = True, compression: str | None = None
    ) -> Files:
        """Export the play history to a text archive."""
        plays = with_empty_as_null(self.history())
        return self._restore(
            "play_history",
            plays,
            play_line(),
            ~is_line_serializable(),
            ordered,
            compression,
        )

    def document_files(self) -> str:
        """Export the document contents to text files and return the output path."""
        path = f"{scratch_folder(self.spark)}/documents"
        text = F.col("text")
        # Readers strip a byte order mark at the start of a file, so prepend a newline to preserve it.
        bom_safe_text = F.when(
            text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
        ).otherwise(text)
        self.table("documents").select(bom_safe_text).write.text(path)
        return path

    def _restore(
        self,
        name: str,
        df: DataFrame,
        line: Column,
        needs_placeholder: Column,
        ordered: bool,
        compression: str | None = None,
    ) -> Files:
        """Write one ``line`` per row, using a placeholder for rows that would not round-trip through text.

        The first column of ``df`` must hold the row number.
        """
        path, placeholder_prefix, (row_number_col, *data_cols) = (
            f"{scratch_folder(self.spark)}/{name}",
            f"{uuid.uuid4()}:",
            df.columns,
        )
        needs_placeholder |= F.col(data_cols[0]).startswith(_BYTE_ORDER_MARK)
        placeholder = F.concat(
            F.lit(placeholder_prefix), F.col(row_number_col).cast("string")
        )
        lines = df.select(
            row_number_col,
            F.when(needs_placeholder, placeholder).otherwise(line).alias("line"),
        )
        lines = (lines.orderBy(row_number_col) if ordered else lines).select("line")
        lines, observation = observe_metrics(
            lines, unfit=F.count_if(F.col("line").startswith(placeholder_prefix))
        )
        lines.write.text(path, compression)
        if not observation.get["unfit"]:
            return path
        _log.warning(
            "%d rows of %s do not fit on a line and are taken from the table",
            observation.get["unfit"],
            name,
        )
        return PatchedFiles(
            path,
            placeholder_prefix,
            df.filter(needs_placeholder).select(
                placeholder.alias("stand_in"), *data_cols
            ),
        )
