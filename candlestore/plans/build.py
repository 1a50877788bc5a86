"""Build the feature table from CSV files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators.csv_lines import (
    ALIASES,
    LINE_ORDER,
    parse_candle_versions,
    clean_candles,
)
from candlestore.operators.features import (
    add_features,
    add_features_in_blocks,
    required_history_rows,
)
from candlestore.operators.frames import with_columns, union_by_name, summarize
from candlestore.operators.resample import (
    Frequency,
    resample,
    resample_latest,
    series_origins,
)
from candlestore.operators.series import BLOCK, repartition_blocks, with_lookback_rows
from candlestore.plans.refresh import merge_and_refresh
from candlestore.plans.results import WriteResult
from candlestore.schema import PERIODS, feature_table_schema, periods_of
from candlestore.sources.archive_folder import SYMBOL_OF_FILE, ArchiveFolder
from candlestore.sources.csv_files import SYMBOL_OF_FOLDER, read_csv_files
from candlestore.sources.store import FeatureStore
from candlestore.sources.table import Batch, ParquetTable
from candlestore.sources.text_files import fixed_splits
from candlestore.storage import Storage, VersionLog
from candlestore.workspace import materialize, create_scratch_folder, write_parquet

log = logging.getLogger(__name__)

# Maximum number of rejected files listed in an error or warning. The rejects table has the full list.
MAX_REJECTS_SHOWN = 20


class MissingColumnsError(ValueError):
    """Raised when an input file is missing the epoch column or one of the OHLC price columns."""


@dataclass(frozen=True)
class CsvInput:
    """Input files and read options for a CSV load.

    `paths` lists files, folders and globs; later entries take precedence for duplicate candles.
    Files missing required columns fail the load if `strict` is set and are skipped otherwise.
    In both cases they are recorded in the table at `rejects_path`, which defaults to a scratch folder.
    """

    paths: str | Sequence[str]
    symbol: str | None = None
    frequency: str = "1min"
    strict: bool = False
    aliases: Mapping[str, Sequence[str]] = field(default_factory=lambda: ALIASES)
    symbol_rule: str = SYMBOL_OF_FOLDER
    rejects_path: str | None = None

    @classmethod
    def of_archive(cls, archive: ArchiveFolder, **options) -> CsvInput:
        """Create an input from an archive folder's current files, using the archive's symbol for each file."""
        return cls([archive.files() or ""], symbol_rule=SYMBOL_OF_FILE, **options)


def _read_accepted_files(
    spark: SparkSession, source: CsvInput
) -> tuple[DataFrame, int]:
    """Return the accepted files' lines with their metadata, and the number of skipped files."""
    files = read_csv_files(
        spark, source.paths, source.symbol, source.aliases, source.symbol_rule
    )
    if skipped_count := files.rejected.count():
        rejects_path = source.rejects_path or create_scratch_folder(spark, "rejected")
        ParquetTable(spark, rejects_path, key=["file_path"], time_column=None).append(
            files.rejected
        )
        examples = "; ".join(
            f"{row.file_path} lacks {row.missing}"
            for row in files.rejected.take(MAX_REJECTS_SHOWN)
        )
        message = f"{skipped_count} files without the required columns are listed in {rejects_path}, among them: {examples}"
        if source.strict:
            raise MissingColumnsError(message)
        log.warning("skipping %s", message)
    return files.lines, skipped_count


def _lines_to_candles(lines: DataFrame) -> DataFrame:
    return clean_candles(lines, ["line_order"]).drop("line_order")


def load_candles(spark: SparkSession, source: CsvInput) -> DataFrame:
    """Load cleaned candles, each with its source file and line."""
    return _lines_to_candles(_read_accepted_files(spark, source)[0])


def _load_bars(
    spark: SparkSession, source: CsvInput, store: FeatureStore
) -> tuple[DataFrame, int]:
    """Return the resampled bars and the skipped file count. Frequencies that need an origin align with the stored bars."""
    lines, skipped_count = _read_accepted_files(spark, source)
    if not Frequency.parse(source.frequency).needs_origin:
        versions = parse_candle_versions(lines, ["line_order"]).drop(*LINE_ORDER)
        return (
            resample_latest(versions, ["line_order"], lines.count(), source.frequency),
            skipped_count,
        )
    candles = materialize(_lines_to_candles(lines))
    candidate_origins = union_by_name(
        summarize(store.read(), ["symbol"], stored="min(ts)"), series_origins(candles)
    )
    origins = summarize(
        candidate_origins, ["symbol"], origin="coalesce(min(stored), min(origin))"
    )
    return resample(candles, source.frequency, origins=origins), skipped_count


def _ensure_feature_table(
    store: FeatureStore, periods: Sequence[int]
) -> tuple[int, ...]:
    """Create the table if it does not exist, and return the periods in its schema."""
    store.create(feature_table_schema(periods))
    return periods_of(store.read([]).columns)


def build(
    spark: SparkSession,
    source: CsvInput,
    store: FeatureStore,
    periods: Sequence[int] = PERIODS,
) -> WriteResult:
    """Compute bars and features from the input files only and upsert full rows. `periods` applies only to a new table.

    Stored history is not read, so every rolling window restarts at the first loaded bar.
    """
    periods = _ensure_feature_table(store, periods)
    series = Frequency.parse(source.frequency).series().for_storing()
    with fixed_splits(spark):
        bars, skipped_count = _load_bars(spark, source, store)
        upserted = store.upsert_rows(
            add_features(bars, periods, series), clustered=True
        )
    return WriteResult.report("built", upserted, skipped_count)


def build_and_refresh(
    spark: SparkSession,
    source: CsvInput,
    store: FeatureStore,
    periods: Sequence[int] = PERIODS,
) -> WriteResult:
    """Load the files and refresh each symbol from its first loaded bar, so rolling windows span stored and new bars."""
    _ensure_feature_table(store, periods)
    with fixed_splits(spark):
        bars, skipped_count = _load_bars(spark, source, store)
        return replace(
            merge_and_refresh(store, bars, source.frequency),
            skipped_files=skipped_count,
        )


class ResumableBuild:
    """A checkpointed `build`, for loads that are too expensive to restart after an interruption.

    The first step writes the bars and their blocks' lookback rows to `slices` partitions. Each subsequent
    step stages the features for one slice, invisible to readers, and the final step commits all slices
    atomically. Progress is stored in the table directory under `name`; a new instance with that name resumes it.
    """

    def __init__(
        self, source: CsvInput, table: ParquetTable, name: str, slices: int = 16
    ):
        self._source = source
        self._table = table
        self._name = name
        self._slices = slices
        self._folder = f"{table.path}/_builds/{name}"
        self._storage = Storage(table.spark)
        self._progress = VersionLog(self._storage, f"{self._folder}/progress")

    def run(self, max_slices: int | None = None) -> WriteResult | None:
        """Run and commit the build, or return None if slices are still pending after staging `max_slices` more."""
        periods = _ensure_feature_table(self._table, PERIODS)
        series = Frequency.parse(self._source.frequency).series().for_storing()
        step, state = self._progress.latest()
        if state is None:
            step = 1
            state = self._save_bars(required_history_rows(periods))
            self._progress.publish(step, state)
        for slice_dir in state["pending"][:max_slices]:
            bars = self._table.spark.read.parquet(
                f"{self._folder}/{state['bars']}/{slice_dir}"
            )
            features = add_features_in_blocks(
                repartition_blocks(bars, series), periods, series
            ).drop(BLOCK)
            state["written"].append(self._table.stage(features, clustered=True))
            state["pending"].remove(slice_dir)
            step += 1
            self._progress.publish(step, state)
        if state["pending"]:
            return None
        upserted = self._table.upsert_staged(
            state["written"], Batch(f"build {self._name}", 0)
        )
        return WriteResult.report("built", upserted, state["skipped"])

    def _save_bars(self, lookback_rows: int) -> dict:
        series = Frequency.parse(self._source.frequency).series()
        bars, skipped_count = _load_bars(self._table.spark, self._source, self._table)
        bars_dir = f"bars-{len(self._storage.names(self._folder, 'bars-*'))}"
        rows = with_lookback_rows(bars, series, lookback_rows)
        sliced = with_columns(
            rows, slice=f"pmod(hash(symbol) + {BLOCK}, {self._slices})"
        )
        write_parquet(sliced, f"{self._folder}/{bars_dir}", "slice")
        pending = self._storage.names(f"{self._folder}/{bars_dir}", "slice=*")
        return {
            "bars": bars_dir,
            "pending": pending,
            "written": [],
            "skipped": skipped_count,
        }
