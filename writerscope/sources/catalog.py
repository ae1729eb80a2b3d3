"""Loading the sales-operations catalog.

Tables are read from Parquet (``<dir>/<name>.parquet``) or, failing that,
from delimited text with a header (``<dir>/<name>.csv``).  Known columns are
cast by name to their declared types; declared date columns that fail to
parse become NULL rather than failing the job.  A table that is absent or
unreadable is reported and skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables the analytics read, in load order.
CORE_TABLES = (
    "hcp_universe", "territory_hierarchy", "monthly_kpis", "monthly_units",
    "monthly_calls_territory", "monthly_calls_tgt_wrtr", "monthly_meetings",
    "monthly_email", "writers_prescribers", "tbm_goals",
)

#: Daily extracts of the monthly facts.
DAILY_TABLES = ("daily_kpis", "daily_calls_territory", "daily_calls_tgt_wrtr", "daily_meetings")

#: Declared date columns per table (month, trimester and calendar dates).
DATE_COLUMNS = {
    "monthly_kpis": ("month_begin_date__c", "month_ending_date__c"),
    "monthly_units": ("month_begin_date__c", "month_ending_date__c"),
    "monthly_calls_territory": ("calendar_month_begin_date__c", "calendar_month_end_date__c"),
    "monthly_calls_tgt_wrtr": ("calendar_month_begin_date__c", "calendar_month_end_date__c"),
    "monthly_meetings": ("month_start_date__c", "month_end_date__c"),
    "monthly_email": ("calendar_month_begin_date__c", "calendar_month_end_date__c"),
    "writers_prescribers": ("trimester_start_date__c", "trimester_end_date__c"),
    "monthly_tot_summary": ("calendar_month_begin_date__c", "calendar_month_end_date__c"),
    "trimester_calls": ("trimester_start_date__c", "trimester_end_date__c"),
} | {name: ("date__c",) for name in DAILY_TABLES}

_COUNTS = "bigint"
#: Declared types of the measure and key columns the operators read.
COLUMN_TYPES = {
    "hcp_universe": {
        "hcp_id": "string", "professional_id__c": "string", "hcp_segment": "string",
        "territory_name": "string", "region_name": "string", "power_score": "double",
        "target_trx": "double", "shared_trx": "double", "called_when_suggested_pct": "double",
        "total_calls": _COUNTS, "specialty_score": "double", "tenure_years": "double",
        "referral_score": "double", "refill_flag": _COUNTS, "early_stop_flag": _COUNTS,
        "switch_flag": _COUNTS, "line2_flag": _COUNTS, "line3_flag": _COUNTS, "specialty": "string",
    },
    "territory_hierarchy": {
        "territory_name__c": "string", "parent_territory_name__v": "string",
        "territory_field_force__c": "string", "region_name__c": "string",
    },
    "monthly_kpis": {"territory_name__c": "string", "kpi_name__c": "string",
                     "kpi_value_for__c": "string", "kpi_value__c": "double"},
    "monthly_units": {"territory_name__c": "string", "kpi_value_for__c": "string",
                      "kpi_value__c": "double"},
    "monthly_calls_territory": {"territory_name__c": "string", "calls_to_hcps__c": _COUNTS,
                                "calls_to_targets__c": _COUNTS, "num_of_hcps_called_on__c": _COUNTS,
                                "num_of_targets_called_on__c": _COUNTS},
    "monthly_calls_tgt_wrtr": {"territory_name__c": "string", "call_type__c": "string",
                               "num_of_calls__c": _COUNTS, "calls_to_writers__c": _COUNTS,
                               "calls_to_prescribers__c": _COUNTS},
    "monthly_meetings": {"territory_name__c": "string", "number_of_meetings__c": _COUNTS,
                         "number_of_attendees__c": _COUNTS},
    "monthly_email": {"territory_name__c": "string", "num_of_emails_sent__c": _COUNTS},
    "writers_prescribers": {"territory_name__c": "string", "number_of_new_writers__c": _COUNTS,
                            "number_of_repeat_writers__c": _COUNTS,
                            "number_of_new_prescribers__c": _COUNTS,
                            "number_of_repeat_prescribers__c": _COUNTS},
    "tbm_goals": {"territory_name__c": "string", "file_load_time__v": "timestamp_ntz",
                  "total_units_baseline1__c": "double", "total_units_baseline2__c": "double",
                  "initial_goals__c": "double", "rbd_adjustments__c": "double",
                  "final_goals__c": "double"},
    "score_history": {"run_id": "string", "hcp_id": "string", "probability": "double",
                      "model_name": "string"},
}
# Daily extracts carry the measures of their monthly tables.
COLUMN_TYPES |= {name: COLUMN_TYPES[name.replace("daily", "monthly")] for name in DAILY_TABLES}


class TableMissing(Exception):
    """Raised when a table cannot be found or read."""


def _conform(name: str, df: DataFrame) -> DataFrame:
    """Cast known columns by name; parse declared dates leniently."""
    types = COLUMN_TYPES.get(name, {})
    dates = set(DATE_COLUMNS.get(name, ()))
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    exprs = {}
    for col_name, type_name in fields.items():
        if col_name in dates and type_name != "date":
            if type_name == "string":
                exprs[col_name] = F.try_to_date(F.trim(F.col(col_name)))
            else:
                exprs[col_name] = F.col(col_name).try_cast("date")
        elif col_name in types and types[col_name] != type_name:
            target = types[col_name]
            src = F.trim(F.col(col_name)) if type_name == "string" and target != "string" else F.col(col_name)
            exprs[col_name] = src.try_cast(target)
    return df.withColumns(exprs) if exprs else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` as Parquet or headed CSV.

    Raises :class:`TableMissing` when neither form can be read.
    """
    base = data_dir.rstrip("/")
    errors = []
    for fmt, path in (("parquet", f"{base}/{name}.parquet"), ("parquet", f"{base}/{name}"),
                      ("csv", f"{base}/{name}.csv")):
        try:
            if fmt == "parquet":
                df = spark.read.parquet(path)
            else:
                df = (spark.read.option("header", True).option("inferSchema", False)
                      .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
                      .csv(path))
            df.schema  # resolve now so a missing path fails here
            return _conform(name, df)
        except AnalysisException as exc:
            errors.append(f"{path}: {exc.getCondition() or exc}")
    raise TableMissing(f"{name}: " + "; ".join(errors))


@dataclass
class Catalog:
    """Loaded tables by name, plus the names that could not be loaded."""

    tables: dict
    missing: dict

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def get(self, name: str):
        return self.tables.get(name)


def load_catalog(spark: SparkSession, data_dir: str, names=CORE_TABLES) -> Catalog:
    """Load every named table that exists; report the rest in ``missing``."""
    tables, missing = {}, {}
    for name in names:
        try:
            tables[name] = read_table(spark, data_dir, name)
        except TableMissing as exc:
            missing[name] = str(exc)
    return Catalog(tables, missing)
