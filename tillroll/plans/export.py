"""BI export job, the report queries behind it, and the run-all entry point."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import report, reports, star
from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.params import DEFAULT, RetentionParams
from tillroll.plans import churn, model, rfm
from tillroll.plans.cleaning import clean_retail_lines
from tillroll.plans.common import clean_table
from tillroll.plans.star import STAR_TABLES, build_star
from tillroll.session import materialise, new_run_folder
from tillroll.sources import tables
from tillroll.sources.sinks import export_csv, read_table, require_tables, save_table, table_counts, written_tables


def _customer_inputs(spark: SparkSession, folder: str, params: RetentionParams):
    clean = clean_table(spark, folder)
    inp = model.inputs_of(clean)
    scores = model.score_latest(model.Snapshots(inp, params), inp)
    return clean, inp, scores


def bi_customer(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    clean, inp, scores = _customer_inputs(spark, folder, params)
    points = materialise(rfm.clusters.standardised_points(rfm.scores_at_end(clean)))
    segments = rfm.segment_table(rfm.labelled_customers(points, params), clean)
    return report.bi_customer(star.dim_customer(clean), segments, scores)


def top_report(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """The contact list, checked for its number of rows and the order of its ranks."""
    clean, _, scores = _customer_inputs(spark, folder, params)
    scores = materialise(scores)
    top = materialise(report.top_report(scores, star.dim_customer(clean), tables.segment_actions(spark, folder)))
    report.check_top_report(top, scores.count(), params.top_k)
    return top


def top_by_segment(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return report.top_by_segment(top_report(spark, folder, params))


def report_header(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    clean, _, scores = _customer_inputs(spark, folder, params)
    return report.report_header(star.fact_sales(clean), scores)


EXPORT_NEEDS = (*STAR_TABLES, "customer_segments", "churn_scores")


def export_bi(spark: SparkSession, out: str, actions: DataFrame, params: RetentionParams = DEFAULT) -> DataFrame:
    """Write the BI CSV folders from the tables of the run in ``out``; fails first if it lacks any."""
    require_tables(spark, out, EXPORT_NEEDS)
    dim_date, dim_customer, dim_product, fact, segments, scores = (read_table(spark, out, n) for n in EXPORT_NEEDS)
    bi = f"{out}/bi"
    export_csv(fact, bi, "fact_sales")
    export_csv(dim_date, bi, "dim_date", single_file=True)
    export_csv(dim_product, bi, "dim_product", single_file=True)
    export_csv(reports.monthly_overview(fact, dim_date), bi, "monthly_overview", single_file=True)
    export_csv(reports.cohort_retention(fact, dim_customer, params.max_cohort_months), bi, "cohort_retention", single_file=True)
    customers = save_table(report.bi_customer(dim_customer, segments, scores), out, "bi_customer")
    export_csv(customers, bi, "customers")
    top = report.top_report(scores, dim_customer, actions)
    report.check_top_report(top, scores.count(), params.top_k)
    export_csv(top, bi, "top500_report", single_file=True)
    return customers


def bi_export(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """BI export job: builds what it needs in a new run folder, then exports; returns bi_customer."""
    out = new_run_folder(spark, "bi")
    steps = Steps(spark, folder, out, params)
    for name in ("cleaning", "star", "rfm", "model"):
        steps.run(name)
    return export_bi(spark, out, tables.segment_actions(spark, folder), params)


class StepFailed(RuntimeError):
    """Raised by ``run_all`` with the name of the step that failed."""


class Steps:
    """The pipeline steps over one run folder; each reads what earlier steps wrote there and writes its own tables."""

    NEEDS = {
        "cleaning": (),
        "star": ("clean_retail",),
        "churn_study": ("clean_retail",),
        "rfm": ("clean_retail",),
        "model": ("clean_retail", "customer_segments"),
        "sensitivity": ("clean_retail",),
        "export": EXPORT_NEEDS,
    }
    WRITES = {
        "cleaning": ("clean_retail", "cleaning_log"),
        "star": STAR_TABLES,
        "rfm": ("customer_segments",),
        "model": ("churn_scores",),
    }
    ORDER = tuple(NEEDS)

    def __init__(self, spark: SparkSession, folder: str, out: str, params: RetentionParams = DEFAULT):
        self.spark, self.folder, self.out, self.params = spark, folder, out, params

    def _clean(self) -> DataFrame:
        return read_table(self.spark, self.out, "clean_retail").select(*CLEAN_COLUMNS)

    def run(self, name: str) -> None:
        fn: Callable[[], object] = getattr(self, f"_{name}")
        fn()

    def _cleaning(self) -> None:
        clean_retail_lines(self.spark, self.folder, self.out)

    def _star(self) -> None:
        build_star(self._clean(), self.out)

    def _churn_study(self) -> None:
        churn.write_study(self._clean(), self.out, self.params)

    def _rfm(self) -> None:
        rfm.build_segments(self._clean(), tables.segment_actions(self.spark, self.folder), self.out, self.params)

    def _model(self) -> None:
        clean = self._clean()
        rfm.load_segments(self.spark, self.out, clean)
        model.run_model_job(model.inputs_of(clean), self.out, self.params)

    def _sensitivity(self) -> None:
        save_table(model.sensitivity_of(model.inputs_of(self._clean()), self.params), self.out, "threshold_sensitivity")

    def _export(self) -> None:
        star.assert_reconciled(star.reconciliation(self._clean(), read_table(self.spark, self.out, "fact_sales")))
        export_bi(self.spark, self.out, tables.segment_actions(self.spark, self.folder), self.params)

    def check_resume(self, order: Sequence[str]) -> None:
        """Fail before any work if the steps in ``order`` need a table that neither they nor earlier ones have written."""
        own = {t for step in order for t in self.WRITES.get(step, ())}
        require_tables(self.spark, self.out, {t for step in order for t in self.NEEDS[step]} - own)


def run_all(
    spark: SparkSession,
    folder: str,
    params: RetentionParams = DEFAULT,
    out: str | None = None,
    start_at: str | None = None,
    stop_before: str | None = None,
) -> DataFrame:
    """Run every step in order; stop at the first failure; resume at ``start_at`` on the tables of the run in ``out``.

    Returns one row per step run: name, status and seconds.
    """
    for step in (start_at, stop_before):
        if step is not None and step not in Steps.ORDER:
            raise ValueError(f"unknown step {step!r}; steps are {', '.join(Steps.ORDER)}")
    out = out or new_run_folder(spark, "all")
    steps = Steps(spark, folder, out, params)
    order = Steps.ORDER[Steps.ORDER.index(start_at) if start_at else 0:Steps.ORDER.index(stop_before) if stop_before else None]
    steps.check_resume(order)
    rows = []
    for name in order:
        t0 = time.perf_counter()
        try:
            steps.run(name)
        except Exception as exc:
            raise StepFailed(f"step {name} failed: {exc}") from exc
        rows.append((name, "done", round(time.perf_counter() - t0, 3)))
    return spark.createDataFrame(rows, "step STRING, status STRING, seconds DOUBLE").withColumn(
        "run_folder", F.lit(out)
    )


REPORTED_AS = {"clean_retail": "clean_retail_lines", "customer_segments": "rfm_segmentation", "churn_scores": "churn_model_top500"}


def run_tables(spark: SparkSession, out: str, earlier: dict[str, str]) -> DataFrame:
    """The tables of a finished run that later steps or reports read: step, rows, and whether the version in ``earlier`` still stands."""
    written = written_tables(spark, out)
    steps = {name: number for number, step in enumerate(Steps.ORDER, 1) for name in Steps.WRITES.get(step, ())}
    rows = [(name, REPORTED_AS.get(name, name), number, written.get(name) == earlier.get(name)) for name, number in steps.items()]
    known = F.broadcast(spark.createDataFrame(rows, "name string, reported string, step_no int, reused boolean"))
    counts = table_counts(spark, out, steps).withColumnRenamed("table_name", "name")
    return counts.join(known, "name").select(F.col("reported").alias("table_name"), "step_no", "row_count", "reused")


def resume_run(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT, out: str | None = None) -> DataFrame:
    """Build the tables up to the star schema, resume the run there as after an interruption, and list its tables."""
    out = out or new_run_folder(spark, "resumed")
    run_all(spark, folder, params, out, stop_before="churn_study")
    earlier = written_tables(spark, out)
    run_all(spark, folder, params, out, start_at="churn_study")
    return run_tables(spark, out, earlier)
