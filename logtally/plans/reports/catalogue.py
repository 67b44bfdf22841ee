"""A catalogue of reports keyed by their requested names, for linking users to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, struct, when

from logtally.plans.reports import run_queue
from logtally.plans.reports.run_windows import plan_runs
from logtally.settings import FINANCE_LOGIN, DEFAULT_NOISE, LoginPage, Noise
from logtally.sinks.ledger import Ledger
from logtally.sinks.stored_table import StoredTable
from logtally.storage import join
from logtally.workspace import intermediate_tables

_CLAIM_SCHEMA = (
    "report_name string, submitted_at timestamp_ntz, run_id bigint, report string"
)
_FIELDS = {
    "report_name": "string",
    "run_id": "bigint",
    "report": "string",
    "replaced_count": "bigint",
    "row_count": "bigint",
    "files": "array<string>",
}


class ReportCatalogue:
    """Manages the reports in ``folder`` and the table that maps each report name to its files.

    Names are only stored as table values, never used as paths. Each run writes its own files, and
    a name is reassigned to a later run only once those are complete, so links never point to a
    partially written report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._reports = join(folder, "reports")
        self._claims = Ledger(spark, join(folder, "claims"), _CLAIM_SCHEMA)
        self._table = StoredTable(spark, join(folder, "catalogue"), _FIELDS, "report")

    def publish(
        self,
        runs: DataFrame,
        logs: DataFrame,
        noise: Noise = DEFAULT_NOISE,
        page: LoginPage = FINANCE_LOGIN,
    ) -> None:
        """Assign each name to the latest valid run that requested it, in this or an earlier call.

        Runs that are already superseded count towards ``replaced_count``, but their reports are
        not written.
        """
        audit_dir = when(col("report") == "login_audit", page.audit_name)
        report_name = concat_ws(
            "/", audit_dir, run_queue.requested_file_name(page)
        ).alias("report_name")
        valid_runs = plan_runs(runs).filter(isnull("problem"))
        existing_claims = self._claims.entries()
        with intermediate_tables(self._spark) as materialize:
            claims = valid_runs.select(report_name, "submitted_at", "run_id", "report")
            claims = materialize(claims.join(existing_claims, "run_id", "left_anti"))
            latest = F.max(struct("submitted_at", "run_id", "report")).alias("latest")
            latest_claims = materialize(
                claims.unionByName(existing_claims)
                .groupBy("report_name")
                .agg(latest, (count("*") - 1).alias("replaced_count"))
                .select("report_name", "latest.*", "replaced_count")
            )
            runs_to_publish = runs.join(latest_claims, "run_id", "left_semi")
            run_queue.process_pending_runs(
                runs_to_publish, logs, self._reports, noise, page
            )
            self._claims.record(claims)
            entries = latest_claims.join(
                run_queue.read_stored_reports(self._spark, self._reports), "run_id"
            )
            self._table.rewrite(self._table.partitions(), lambda _: entries)

    def read(self) -> DataFrame:
        """Return one row per ``report_name``, with its assigned run and ordered ``files``."""
        return self._table.read()
