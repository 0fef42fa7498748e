"""Catalog of the nine standard reports, keyed by published name, and their settings."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.operators.layout import Layout
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.reports import figures, layouts
from tillsight.sources import report_csv
from tillsight.sources.scratch import create_scratch_path
from tillsight.sources.tables import read_merchants, read_purchases

# Grains of the rollups that reports can share. TIME_GRAIN yields a few thousand rows and MERCHANT_GRAIN a few per
# merchant. Adding month to the latter would yield nearly half as many rows as the purchases: not worth materializing.
TIME_GRAIN = ("month_start", "hour", "category", "in_installments")
MERCHANT_GRAIN = ("merchant_id", "state_id", "city_id", "category")


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for the standard reports.

    Attributes:
        top_merchants: Number of merchants listed per month and city.
        top_hours: Number of hours listed per category.
        busiest_merchants: Number of top merchants by transaction count to compare with their top city.
        rank_missing_id: Whether purchases with a null merchant id can take a position in that ranking.
        pool_namesakes: Whether merchants with the same name are combined into one average per state.
        chronological: Whether months are sorted chronologically instead of alphabetically.
        rates: The assumptions used to compute the profit metrics.
    """

    top_merchants: int = 5
    top_hours: int = 3
    busiest_merchants: int = 20
    rank_missing_id: bool = True
    pool_namesakes: bool = True
    chronological: bool = False
    rates: ProfitModel = DEFAULT_PROFIT_MODEL


STANDARD_SETTINGS = ReportSettings()


@dataclass(frozen=True)
class Report:
    """Definition of how a report is computed and written.

    Attributes:
        figures: Computes the typed result from sales, plus the merchant directory if ``shows_names`` is set.
        layout: The output layout.
        grain: The dimensions of a rollup sufficient to compute the report.
        shows_names: Whether the report needs the merchant directory.
        write: Writes the result to a folder using the layout.
        read: Reads the report back from that folder.
    """

    figures: Callable[..., DataFrame]
    layout: Layout
    grain: tuple[str, ...]
    shows_names: bool = False
    write: Callable[[DataFrame, Layout, str], None] = report_csv.write_single_file
    read: Callable[..., DataFrame] = report_csv.read_report

    def compute(
        self, sales: DataFrame, merchants: DataFrame | None = None
    ) -> DataFrame:
        """Compute the typed, unformatted result."""
        return (
            self.figures(sales, merchants) if self.shows_names else self.figures(sales)
        )

    def settings(self) -> str:
        """Return a settings fingerprint that distinguishes variants of a report."""
        return repr(
            (
                getattr(self.figures, "keywords", {}),
                list(self.layout.order),
                dict(self.layout.headers),
            )
        )


def build_standard_reports(
    settings: ReportSettings = STANDARD_SETTINGS,
) -> dict[str, Report]:
    """Build the nine report definitions, keyed by output folder name."""
    apply_month_order = (
        _with_chronological_order if settings.chronological else lambda layout: layout
    )
    return {
        "q1_top_merchants": Report(
            partial(figures.top_merchants, places=settings.top_merchants),
            apply_month_order(layouts.TOP_MERCHANTS),
            ("merchant_id", "city_id", "month_start"),
            shows_names=True,
        ),
        "q2_avg_by_state": Report(
            partial(figures.average_by_state, pool_namesakes=settings.pool_namesakes),
            layouts.AVERAGE_BY_STATE,
            MERCHANT_GRAIN,
            shows_names=True,
            write=report_csv.write_concatenated_file,
            read=report_csv.read_large_report,
        ),
        "q3_top_hours": Report(
            partial(figures.top_hours, places=settings.top_hours),
            layouts.TOP_HOURS,
            TIME_GRAIN,
        ),
        "q4_correlation_analysis": Report(
            partial(
                figures.category_fit,
                places=settings.busiest_merchants,
                rank_missing_id=settings.rank_missing_id,
            ),
            layouts.CATEGORY_FIT,
            MERCHANT_GRAIN,
        ),
        "q5_cities_analysis": Report(
            figures.city_summary, layouts.CITY_SUMMARY, MERCHANT_GRAIN
        ),
        "q5_recommended_categories": Report(
            figures.category_summary, layouts.CATEGORY_SUMMARY, TIME_GRAIN
        ),
        "q5_seasonality": Report(
            figures.month_summary, apply_month_order(layouts.MONTH_SUMMARY), TIME_GRAIN
        ),
        "q5_recommended_hours": Report(
            figures.hour_summary, layouts.HOUR_SUMMARY, TIME_GRAIN
        ),
        "q5_installment_analysis": Report(
            partial(figures.installment_summary, rates=settings.rates),
            layouts.INSTALLMENT_SUMMARY,
            TIME_GRAIN,
        ),
    }


def _with_chronological_order(layout: Layout) -> Layout:
    order = {
        ("month_start" if name == "month_year" else name): direction
        for name, direction in layout.order.items()
    }
    return replace(layout, order=order)


def publish_report(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Compute a standard report from ``data_dir``, write it to ``path`` or scratch space, and read it back."""
    report = build_standard_reports()[name]
    path = path or create_scratch_path(spark, name)
    merchants = read_merchants(spark, data_dir) if report.shows_names else None
    result = report.compute(as_sales(read_purchases(spark, data_dir)), merchants)
    report.write(result, report.layout, path)
    return report.read(spark, path, report.layout.format(result).schema)


def query_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top five merchants by revenue for each month and city."""
    return publish_report(spark, data_dir, "q1_top_merchants")


def query_average_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average ticket by merchant name and state."""
    return publish_report(spark, data_dir, "q2_avg_by_state")


def query_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top three hours by revenue for each category."""
    return publish_report(spark, data_dir, "q3_top_hours")


def query_category_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish whether each of the twenty busiest merchants has the same top category as its top city."""
    return publish_report(spark, data_dir, "q4_correlation_analysis")


def query_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales by city."""
    return publish_report(spark, data_dir, "q5_cities_analysis")


def query_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales by category."""
    return publish_report(spark, data_dir, "q5_recommended_categories")


def query_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales by month."""
    return publish_report(spark, data_dir, "q5_seasonality")


def query_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales by hour of day."""
    return publish_report(spark, data_dir, "q5_recommended_hours")


def query_installment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales and profit with and without installments."""
    return publish_report(spark, data_dir, "q5_installment_analysis")
