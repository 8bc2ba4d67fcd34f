"""Build the archive that all other jobs read from a delivery of plain CSV files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from kinfold.functions.paths import survey_number
from kinfold.operators.columns import rename_and_copy, union_branches
from kinfold.operators.lookups import lookup_or_default
from kinfold.operators.ordering import with_position
from kinfold.operators.routing import route_first_match
from kinfold.operators.skew import join_small_side
from kinfold.plans.indicators.series import read_indicator_files
from kinfold.sources.archive import (
    COLUMN_TYPES,
    LOADED_RECORDS,
    TABLE_COLUMNS,
    Archive,
    get_file_variables,
)
from kinfold.sources.csv_files import read_csv_text, source_path
from kinfold.sources.filesystem import WRITE_SETTINGS, exists
from kinfold.sources.listing import DICTIONARY, list_files
from kinfold.sources.raw_files import read_delivered_lines
from kinfold.sources.record_lines import (
    REJECT_COLUMNS,
    REJECT_SCHEMA,
    bind_columns,
    get_bound_field,
    validate_lines,
    chosen_files,
    parse_file_headers,
    stage_records,
)
from kinfold.workspace import materialize, new_scratch_folder

# Source-to-archive column mappings for each type of delivered file.
DICTIONARY_HEADER = {
    "FileCode": "file_code",
    "RecordName": "record_name",
    "RecordTypeValue": "record_type_value",
    "RecordLabel": "record_label",
    "ItemType": "item_type",
    "Name": "var_name",
    "Label": "label",
    "Start": "start_pos",
    "Len": "len",
    "Occurrences": "occurrences",
    "FMETYPE": "field_type",
}
SHEET_HEADER = {
    **DICTIONARY_HEADER,
    "OUTPUT_CountAsTreatmentSought": "full_treat",
    "Note": "note",
    "Any_Treat": "any_treat",
}
DOWNLOAD_HEADER = {
    "Country": "country",
    "Year": "survey_years",
    "Survey_ID_num": "survey_id",
    "_surveyInfoPageURL": "info_url",
    "_surveyDataPageURL": "data_url",
    "_surveyDirectDownloadURL": "download_url",
    "CountryCodeShort": "short_code",
    "_srvyFileName": "file_name",
    "_outputPath": "output_path",
}
COUNTRY_HEADER = {
    "Shortname": "short_name",
    "Official Name": "official_name",
    "ISO3": "iso3",
    "ISO2": "iso2",
    "CountryCodeShort": "short_code",
}
ENDEMIC_HEADER = {"id": "iso3"}

# The key columns required in every dictionary row.
DICTIONARY_KEY = ("file_code", "record_name", "var_name")
# The table of all rows rejected during import, each with its `reason`.
REJECTED_TABLE = "import_rejects"


@dataclass(frozen=True)
class Delivery:
    """Absolute paths of the delivered files. Omitted inputs are not imported.

    `record_dirs` are searched in order for each survey's files. They are listed together with `listed_dirs`,
    such as the folder of downloads and GPS files. `sheets` maps `reviewed`, `earlier` or `drugs` to its file.
    `headers` overrides the default column mapping per archive table.
    """

    record_dirs: Sequence[str] = ()
    dictionary_dir: str | None = None
    indicator_dir: str | None = None
    listed_dirs: Sequence[str] = ()
    download_log: str | None = None
    country_codes: str | None = None
    endemic_countries: str | None = None
    sheets: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def header(self, table: str, default_mapping: Mapping[str, str]) -> dict[str, str]:
        """Return the source-to-archive column mapping for a table, with overrides applied."""
        overrides = self.headers.get(table, {})
        return {
            **{
                source: target
                for source, target in default_mapping.items()
                if target not in overrides.values()
            },
            **overrides,
        }


def _missing_columns_error(
    path: str, missing: Sequence[str], column_mapping: Mapping[str, str]
) -> ValueError:
    source_names = {target: source for source, target in column_mapping.items()}
    return ValueError(
        f"{path} lacks the column {', '.join(f'{source_names[name]} ({name})' for name in missing)}"
    )


def read_sheet(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Read a CSV file, rename its columns to archive names where needed, and add a `row_id` in file order."""
    sheet = read_csv_text(spark, path)
    indexed = sheet.withColumn(
        "_place", struct(source_path(), monotonically_increasing_id())
    )
    renamed = rename_and_copy(
        indexed,
        {
            source: target
            for source, target in column_mapping.items()
            if source in sheet.columns
        },
    )
    missing = [name for name in required if name not in renamed.columns]
    if missing:
        raise _missing_columns_error(path, missing, column_mapping)
    return with_position(renamed, ["_place"], "row_id").drop("_place")


def read_dictionaries(
    lines: DataFrame, files: DataFrame, column_mapping: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Parse dictionary files and return the valid rows, with archive column names, and the rejected lines.

    Raises `ValueError` if a file is missing a key column.
    """
    layouts = bind_columns(files.drop("record_name"), list(column_mapping))
    missing_exprs = [
        f"nvl2(positions[{list(column_mapping.values()).index(name)}], NULL, '{name}')"
        for name in DICTIONARY_KEY
    ]
    missing = array_compact(array(*map(F.expr, missing_exprs)))
    invalid_file = (
        layouts.select("path", missing.alias("missing"))
        .filter("size(missing) > 0")
        .orderBy("path")
        .first()
    )
    if invalid_file:
        raise _missing_columns_error(
            invalid_file.path, invalid_file.missing, column_mapping
        )
    field_exprs = {
        name: get_bound_field(i, blank=None)
        for i, name in enumerate(column_mapping.values())
    }
    has_null_key = " OR ".join(f"{name} IS NULL" for name in DICTIONARY_KEY)
    validated = validate_lines(lines, layouts).withColumns(field_exprs)
    validated = validated.withColumn(
        "reason", F.expr(f"coalesce(reason, if({has_null_key}, 'empty_key', NULL))")
    )
    return validated.filter("reason IS NULL"), validated.filter(
        "reason IS NOT NULL"
    ).select(*REJECT_COLUMNS)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match an archive table's schema, filling missing columns with null."""
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in TABLE_COLUMNS[table]
    }
    cast_exprs = [
        f"try_cast({expr} AS {COLUMN_TYPES.get(name, 'string')}) AS {name}"
        for name, expr in source_exprs.items()
    ]
    return df.selectExpr(*cast_exprs)


class _PreparedImport:
    """The output `tables` and `rejected` rows of a delivery, validated but not yet written."""

    def __init__(self, spark: SparkSession, delivery: Delivery):
        self.spark, self.delivery = spark, delivery
        self.tables: dict[str, DataFrame] = {}
        self.rejected = [spark.createDataFrame([], REJECT_SCHEMA).limit(0)]
        listing_dirs = list(
            filter(
                None,
                [*delivery.record_dirs, delivery.dictionary_dir, *delivery.listed_dirs],
            )
        )
        if delivery.download_log:
            self._add_downloads(delivery.download_log)
        if delivery.country_codes:
            self._add_countries(delivery.country_codes, delivery.endemic_countries)
        if delivery.sheets:
            self._add_sheets(delivery.sheets)
        if delivery.dictionary_dir:
            self._add_dictionaries(delivery.dictionary_dir)
        if delivery.indicator_dir:
            self.tables["indicators"] = read_indicator_files(
                spark, delivery.indicator_dir
            )
        if listing_dirs:
            self._add("file_listing", list_files(spark, listing_dirs))
        if delivery.record_dirs:
            self._add_records(delivery.record_dirs)

    def _add(self, table: str, df: DataFrame) -> None:
        self.tables[table] = conform_to_schema(df, table)

    def _sifted(self, sheet: DataFrame, path: str, **reject_rules: str) -> DataFrame:
        """Return the rows that match no reject rule. Record the rest as JSON rejects, counting the header as row 1."""
        validated = route_first_match(
            sheet.withColumn("line", to_json(struct("*"))), reject_rules, name="reason"
        )
        with_source = validated.select(
            lit(path).alias("path"), F.expr("row_id + 1 AS line_no"), "line", "reason"
        )
        self.rejected.append(with_source.filter("reason IS NOT NULL"))
        return validated.filter("reason IS NULL").drop("line", "reason")

    def _survey_lines(self, folders: str | Sequence[str]) -> DataFrame:
        lines = read_delivered_lines(self.spark, folders)
        self.rejected.append(
            lines.filter("survey_id IS NULL").withColumn(
                "reason", lit("unknown_file_name")
            )
        )
        return lines.filter("survey_id IS NOT NULL")

    def _add_downloads(self, path: str) -> None:
        column_mapping = self.delivery.header("downloads", DOWNLOAD_HEADER)
        downloads = read_sheet(
            self.spark,
            path,
            column_mapping,
            ["survey_id", "country", "short_code", "survey_years"],
        )
        self._add(
            "downloads",
            self._sifted(
                downloads,
                path,
                no_survey_number="try_cast(survey_id AS BIGINT) IS NULL",
            ),
        )

    def _country_sheet(
        self, path: str, default_mapping: Mapping[str, str], *required: str
    ) -> DataFrame:
        sheet = read_sheet(
            self.spark,
            path,
            self.delivery.header("countries", default_mapping),
            required,
        )
        sheet = sheet.withColumn(
            "first_row", F.min("row_id").over(Window.partitionBy("iso3"))
        )
        return self._sifted(
            sheet, path, empty_key="iso3 IS NULL", repeated_key="row_id > first_row"
        )

    def _add_countries(self, codes_path: str, endemic_path: str | None) -> None:
        codes = self._country_sheet(codes_path, COUNTRY_HEADER, "iso3", "short_code")
        if endemic_path is None:
            self._add("countries", codes.withColumn("endemic", lit(False)))
            return
        endemic_sheet = self._country_sheet(endemic_path, ENDEMIC_HEADER, "iso3").drop(
            "endemic"
        )
        joined = endemic_sheet.join(
            codes.selectExpr("iso3", "true AS endemic"), "iso3", "left"
        )
        endemic = self._sifted(joined, endemic_path, unknown_country="endemic IS NULL")
        self._add(
            "countries",
            lookup_or_default(codes, endemic, ["iso3"], ["row_id"], {"endemic": False}),
        )

    def _add_sheets(self, paths: Mapping[str, str]) -> None:
        column_mapping = self.delivery.header("flag_sheets", SHEET_HEADER)
        required = ["file_code", "var_name", "full_treat", "any_treat"]
        sheets = {
            name: read_sheet(self.spark, path, column_mapping, required)
            for name, path in paths.items()
        }
        combined = union_branches(
            *[sheet.withColumn("sheet", lit(name)) for name, sheet in sheets.items()]
        )
        combined = combined.withColumn("survey_id", survey_number("file_code"))
        self._add("flag_sheets", with_position(combined, ["sheet", "row_id"], "row_id"))

    def _add_dictionaries(self, folder: str) -> None:
        lines = self._survey_lines(folder)
        files = materialize(
            parse_file_headers(lines).filter(col("record_name") == DICTIONARY)
        )
        dictionaries, rejected = read_dictionaries(
            lines, files, self.delivery.header("record_spec", DICTIONARY_HEADER)
        )
        self.rejected.append(rejected)
        self._add(
            "record_spec",
            with_position(dictionaries, ["survey_id", "path", "line_no"], "row_id"),
        )

    def _add_records(self, folders: Sequence[str]) -> None:
        """Add the raw lines and record tables. Records get `batch` 0 and their file's modification time as `loaded_at`."""
        lines = self._survey_lines(folders)
        self._add("record_lines", lines)
        variables = {
            record: get_file_variables(table)
            for record, table in LOADED_RECORDS.items()
        }
        files = materialize(chosen_files(lines, list(variables), folders))
        records, rejected = stage_records(
            lines, files, variables, new_scratch_folder(self.spark)
        )
        self.rejected.append(rejected)
        load_metadata = files.join(self.tables["file_listing"], "path", "left")
        load_metadata = load_metadata.selectExpr(
            "survey_id", "record_name", "modified_at AS loaded_at", "0 AS batch"
        )
        for record, df in records.items():
            enriched = join_small_side(
                df.replace("", None),
                load_metadata.filter(col("record_name") == record),
                ["survey_id"],
            )
            self._add(
                LOADED_RECORDS[record],
                with_position(enriched, ["survey_id", "line_no"], "row_id"),
            )


def import_delivery(
    spark: SparkSession, delivery: Delivery, data_dir: str
) -> list[str]:
    """Import a delivery into archive tables under `data_dir`, and return the table names.

    Nothing is written if a file is missing a key column or a target table already exists: an import
    never overwrites data. Rejected rows are appended to the `import_rejects` table with their reason.
    """
    archive = Archive(spark, data_dir)
    prepared = _PreparedImport(spark, delivery)
    existing_tables = [
        table for table in prepared.tables if exists(spark, archive.path(table))
    ]
    if existing_tables:
        raise FileExistsError(
            f"The archive at {data_dir} already has {', '.join(existing_tables)}"
        )
    for table, df in prepared.tables.items():
        df.write.options(**WRITE_SETTINGS).parquet(archive.path(table))
    rejected = union_branches(*prepared.rejected).select(*REJECT_COLUMNS)
    rejected.write.options(**WRITE_SETTINGS).mode("append").parquet(
        archive.path(REJECTED_TABLE)
    )
    return list(prepared.tables)
