"""Filter the facts of periodic reports and join them to their statement lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from finpanel.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from finpanel.operators.ordered import repartition_unless_skewed, find_skewed_keys
from finpanel.operators.sets import stack
from finpanel.session import run_concurrently
from finpanel.sources.tables import load

STATEMENTS = ("BS", "IS", "CF")
PERIODIC_FORMS = ("10-K", "10-Q")
TAG_KEY = ["tag", "version"]
LINE_KEY = ["adsh", *TAG_KEY]
# A taxonomy has about 20,000 tags and one version per year, regardless of the number of filings.
MAX_BROADCAST_TAGS = 1_000_000

JOINED_FACTS_SCHEMA = """
    stmt string, archive string, adsh string, report int, line int, tag string, version string,
    ddate int, qtrs int, uom string, value double"""
JOINED_COLUMNS = [field.split()[0] for field in JOINED_FACTS_SCHEMA.split(",")]


@dataclass(frozen=True)
class FilingTables:
    """The four tables of a filing archive: filings, numeric facts, statement lines and tags.

    ``skewed`` is true for the subset of skewed filings split off by :meth:`routes`.
    """

    filings: DataFrame
    facts: DataFrame
    lines: DataFrame
    tags: DataFrame
    skewed: bool = False

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> FilingTables:
        """Read the four consolidated tables from a data directory."""
        table_names = ("filing_sub", "filing_num", "filing_pre", "filing_tag")
        return cls(*(load(spark, data_dir, name) for name in table_names))

    def routes(self) -> list[FilingTables]:
        """Split the tables into non-skewed filings and, if there are any, skewed filings.

        A skewed filing has too many facts and lines for one task, so its rows are shuffled by each step's
        finer-grained key. Isolating it means all other filings still need only one shuffle, by filing.
        """
        skewed_keys = find_skewed_keys(
            self.facts.select("adsh").union(self.lines.select("adsh")), ["adsh"]
        )
        if skewed_keys is None:
            return [self]
        tables = (self.filings, self.facts, self.lines)
        return [
            FilingTables(
                *(df.join(skewed_keys, "adsh", how) for df in tables), self.tags, skewed
            )
            for how, skewed in (("left_anti", False), ("left_semi", True))
        ]


def filter_periodic_reports(filings: DataFrame) -> DataFrame:
    """Keep annual and quarterly reports, excluding amendments."""
    return filings.filter(col("form").isin(*PERIODIC_FORMS))


def filter_main_registrant(facts: DataFrame) -> DataFrame:
    """Drop facts reported for co-registrants (subsidiaries)."""
    return facts.filter("coreg IS NULL OR coreg = ''")


def drop_foreign_currencies(facts: DataFrame) -> DataFrame:
    """Drop amounts in currencies other than USD; non-currency units such as shares are kept."""
    return facts.filter((col("uom") == "USD") | ~col("uom").rlike(r"^[A-Z]{3}\z"))


def tag_lookup(tags: DataFrame) -> DataFrame:
    """Deduplicate ``tags`` and broadcast them if small enough, to avoid a shuffle on a skewed join key."""
    distinct_tags = tags.distinct()
    return broadcast_if_small(distinct_tags, distinct_tags.count(), MAX_BROADCAST_TAGS)


def statement_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of balance sheets, income statements and cash-flow statements."""
    return lines.filter(col("stmt").isin(*STATEMENTS)).drop("archive")


@dataclass(frozen=True)
class PeriodicReports:
    """Periodic reports with their facts and statement lines, both carrying the filing's ``ddate`` and ``archive``.

    Custom tags are excluded. Facts are limited to the main registrant and the reporting period, and exclude
    foreign currencies. Facts and lines are partitioned by filing unless ``source`` is skewed.
    """

    source: FilingTables
    filings: DataFrame
    facts: DataFrame
    lines: DataFrame

    @classmethod
    def by_route(cls, tables: FilingTables) -> list[PeriodicReports]:
        """Build the reports for each route. Large tables are shuffled once, after all map-side filters and joins."""
        standard_tags = tables.tags.filter("custom = 0").select(TAG_KEY)
        jobs = [
            partial(tag_lookup, standard_tags),
            filter_periodic_reports(tables.filings).count,
            tables.routes,
        ]
        standard_tags, filing_count, routes = run_concurrently(
            tables.filings.sparkSession, jobs
        )
        return [
            cls._of(
                route, standard_tags, few_filings=filing_count <= MAX_BROADCAST_ROWS
            )
            for route in routes
        ]

    @classmethod
    def _of(
        cls, route: FilingTables, standard_tags: DataFrame, *, few_filings: bool
    ) -> PeriodicReports:
        filings = filter_periodic_reports(route.filings)
        periods = filings.selectExpr("adsh", "period AS ddate", "archive")

        def join_to_reports(df: DataFrame, join_keys: list[str]) -> DataFrame:
            df = df.drop("archive").join(standard_tags, TAG_KEY, "left_semi")
            if few_filings:
                return repartition_unless_skewed(
                    df.join(broadcast(periods), join_keys), "adsh", route.skewed
                )
            return repartition_unless_skewed(df, "adsh", route.skewed).join(
                repartition_unless_skewed(periods, "adsh", route.skewed), join_keys
            )

        facts = join_to_reports(
            drop_foreign_currencies(filter_main_registrant(route.facts)),
            ["adsh", "ddate"],
        )
        return cls(
            route,
            filings,
            facts,
            join_to_reports(statement_lines(route.lines), ["adsh"]),
        )

    def pairs(self) -> DataFrame:
        """Return one row per fact and statement line that presents it."""
        return self.facts.join(self.lines.drop("ddate", "archive"), LINE_KEY).select(
            JOINED_COLUMNS
        )

    def leading_pairs(self) -> DataFrame:
        """Join each fact to only its first line on each statement.

        ``pairs`` counts the lines each row represents, so duplicate facts and lines cause no join fan-out.
        Non-skewed filings remain partitioned by filing, so standardizing them needs no further shuffle.
        """
        first_lines = (
            repartition_unless_skewed(
                statement_lines(self.source.lines), "adsh", self.source.skewed
            )
            .groupBy(*LINE_KEY, "stmt")
            .agg(
                F.min(struct("report", "line")).alias("place"),
                count("*").alias("pairs"),
            )
        )
        joined = self.facts.join(first_lines, LINE_KEY)
        return joined.select(
            "stmt", "adsh", "place.*", "tag", "qtrs", "uom", "value", "pairs"
        )


def join_report_facts(tables: FilingTables) -> DataFrame:
    """Return the facts of all periodic reports, with one row per statement line that presents them."""
    return stack(reports.pairs() for reports in PeriodicReports.by_route(tables))
