"""Readers and writers for comma-, semicolon- or tab-delimited files with a header row."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from finpanel.functions.parsing import with_pushdown_barrier
from finpanel.functions.sql import quoted
from finpanel.operators.sets import stack
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.sources.listings import FileSet, read_first_lines, in_files
from finpanel.sources.tables import nan_to_null
from finpanel.storage import claim, materialize, read_first_line

MAX_LAYOUTS = 256
MAX_NAMED_FILES = 1000

# RFC 4180 quoting; whitespace and microsecond precision are preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"'


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    sep: str = ",",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    keep_other_folders: bool = False,
) -> None:
    """Write ``rows`` as a directory of CSV files with headers, partitioned by ``partition_by``.

    ``keep_other_folders`` enables dynamic partition overwrite, which replaces only the partitions present in ``rows``.
    """
    if mode == "overwrite":
        claim(rows.sparkSession, path)
    writer = rows.write.partitionBy(*partition_by).options(**_DIALECT)
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
    )
    writer.csv(path, mode=mode, sep=sep, timestampFormat=_TIMESTAMP_FORMAT)


class CsvLayout(NamedTuple):
    """A header and multiline setting, together with the ``files`` that share them."""

    header: tuple[str, ...]
    multiline: bool
    files: FileSet


@dataclass(frozen=True)
class CsvFiles:
    """CSV files grouped by layout. Each layout is read in one scan, regardless of how many files use it.

    A large file is split across tasks unless it contains a quoted line break. If such a file has CRLF line
    endings, Spark reads a quoted CRLF as LF.
    """

    spark: SparkSession
    paths: str | list[str]
    sep: str
    layouts: Sequence[CsvLayout]
    headers_seen: bool = True

    @classmethod
    def inspected(
        cls,
        spark: SparkSession,
        paths: str | list[str],
        sep: str = ",",
        max_named: int = MAX_NAMED_FILES,
    ) -> CsvFiles:
        """Detect each file's header and multiline setting in a single text scan. Empty files have no layout.

        If at most ``max_named`` files differ from the most common layout, they are selected with a path filter.
        Otherwise all paths stay in a DataFrame that is joined to the rows.
        """
        files_df = materialize(
            read_first_lines(
                _read_non_blank_lines(spark, paths),
                _has_unclosed_quote(col("value"), sep),
            )
        )
        layout_counts = (
            files_df.groupBy("first_line", "marked")
            .count()
            .limit(MAX_LAYOUTS + 1)
            .collect()
        )
        if len(layout_counts) > MAX_LAYOUTS:
            raise ValueError(
                f"The files begin in more than {MAX_LAYOUTS} different ways; do they have headers?"
            )
        layout_counts.sort(key=lambda row: row[::-1], reverse=True)
        predicates = [
            (col("first_line") == line) & (col("marked") == multiline)
            for line, multiline, _ in layout_counts
        ]

        if len(layout_counts) <= 1:
            file_sets = [FileSet(lit(True))]
        elif sum(count for *_, count in layout_counts[1:]) <= max_named:
            outliers = (
                files_df.filter(~predicates[0])
                .select("first_line", "marked", "path")
                .collect()
            )
            path_filters = (
                in_files([file.path for file in outliers if file[:2] == row[:2]])
                for row in layout_counts[1:]
            )
            file_sets = map(
                FileSet, [~in_files([file.path for file in outliers]), *path_filters]
            )
        else:
            tasks = [
                partial(FileSet.of_table, files_df.filter(predicate), count)
                for predicate, (*_, count) in zip(predicates, layout_counts)
            ]
            file_sets = run_concurrently(spark, tasks)
        layouts = [
            CsvLayout(_parse_header(line, sep), multiline, file_set)
            for (line, multiline, _), file_set in zip(layout_counts, file_sets)
        ]
        return cls(spark, paths, sep, layouts)

    @classmethod
    def declared(
        cls,
        spark: SparkSession,
        paths: str | list[str],
        sep: str = ",",
        *,
        multiline: bool,
    ) -> CsvFiles:
        """Skip layout detection for files known to share one layout. Reading fails on a header mismatch."""
        header_rows = spark.read.text(paths).filter("trim(value) != ''").head(1)
        layouts = [
            CsvLayout(_parse_header(line, sep), multiline, FileSet(lit(True)))
            for (line,) in header_rows
        ]
        return cls(spark, paths, sep, layouts, headers_seen=False)

    @property
    def headings(self) -> list[str]:
        """The distinct column names across all files."""
        return list(
            dict.fromkeys(name for layout in self.layouts for name in layout.header)
        )

    def read(
        self,
        schema: str | StructType,
        *,
        optional: Sequence[str] = (),
        synonyms: Mapping[str, str] | None = None,
        path_column: str | None = None,
        malformed_column: str | None = None,
    ) -> DataFrame:
        """Read the ``schema`` columns, matching each to a file's header by name or by its alias in ``synonyms``.

        Other columns, such as a leading row index, are dropped. An unparseable value is an error, as is a missing
        column that is not ``optional``. If set, ``path_column`` holds each row's source file path.

        With a ``malformed_column``, neither is an error. That column then holds the raw text of each line with an
        unparseable value or the wrong number of fields, and of every line in a file missing a required column.
        """
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        extra_columns = {
            internal_name: name
            for internal_name, name in {
                "path": path_column,
                "malformed": malformed_column,
            }.items()
            if name
        }

        def read_layout(layout: CsvLayout) -> DataFrame:
            header_names = {name: name for name in declared.names}
            header_names |= {
                name: alias
                for name, alias in (synonyms or {}).items()
                if alias in layout.header
            }
            required_columns = {
                header_names[name] for name in declared.names if name not in optional
            }
            present_fields = [
                field for field in declared if header_names[field.name] in layout.header
            ]
            field_positions = [
                (field, layout.header.index(header_names[field.name]))
                for field in present_fields
            ]
            if malformed_column and not required_columns <= set(layout.header):
                df = _read_non_blank_lines(self.spark, self.paths).filter(
                    layout.files.admitted
                )
                df = df.selectExpr(
                    "struct() AS cells",
                    "_metadata.file_path AS path",
                    "value AS malformed",
                )
            else:
                _require_columns(layout.header, required_columns)
                df = self._parsed(
                    layout,
                    field_positions,
                    lenient=bool(malformed_column) or layout.files.members is not None,
                )
            if layout.files.members is not None:
                df = _filter_to_member_files(
                    df, layout.files.members, strict=not malformed_column
                )
            return df.selectExpr(
                "cells.*",
                *(
                    f"{internal_name} AS {quoted(name)}"
                    for internal_name, name in extra_columns.items()
                ),
            )

        column_ddls = [
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in declared
        ]
        column_ddls += [f"{quoted(name)} string" for name in extra_columns.values()]
        return nan_to_null(
            stack(
                [
                    create_small_dataframe(self.spark, [], ", ".join(column_ddls)),
                    *map(read_layout, self.layouts),
                ]
            )
        )

    def _parsed(
        self,
        layout: CsvLayout,
        field_positions: Sequence[tuple[StructField, int]],
        *,
        lenient: bool,
    ) -> DataFrame:
        """Parse the layout's files into ``cells`` and ``path``, plus the raw ``malformed`` text if ``lenient``."""
        read_schema = _build_string_schema(layout.header)
        field_exprs = []
        for field, position in field_positions:
            read_schema[position].dataType = field.dataType
            field_exprs.append(
                f"{quoted(read_schema[position].name)} AS {quoted(field.name)}"
            )
        select_exprs = [
            f"struct({', '.join(field_exprs)}) AS cells",
            "_metadata.file_path AS path",
        ]
        options = {"mode": "FAILFAST"}
        if lenient:
            corrupt_record_column = f"line#{len(read_schema)}"
            read_schema.add(corrupt_record_column, StringType())
            options = {
                "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": corrupt_record_column,
                "columnPruning": False,
            }
            # Spark validates only the fields a query uses. Wrapping them in a generator prevents column pruning.
            select_exprs = [
                f"inline(array(struct({', '.join(select_exprs)}, {quoted(corrupt_record_column)} AS malformed)))"
            ]
        reader = self.spark.read.schema(read_schema).options(
            **_DIALECT, **options, enforceSchema=self.headers_seen
        )
        df = reader.csv(self.paths, sep=self.sep, multiLine=layout.multiline)
        return df.filter(layout.files.admitted).selectExpr(*select_exprs)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | StructType,
    *,
    sep: str = ",",
    multiline: bool | None = None,
    **options,
) -> DataFrame:
    """Read the ``schema`` columns from CSV files whose headers may differ; see :meth:`CsvFiles.read`.

    Passing ``multiline`` declares that all files share one layout, which skips the layout detection scan.
    """
    if multiline is None:
        return CsvFiles.inspected(spark, paths, sep).read(schema, **options)
    return CsvFiles.declared(spark, paths, sep, multiline=multiline).read(
        schema, **options
    )


def group_paths_by_header(
    spark: SparkSession, paths: Sequence[str], sep: str = ","
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header, skipping empty files.

    Intended for a few large files: it reads the first line of each directly, without starting a Spark job.
    """
    paths_by_header = defaultdict(list)
    for path, line in zip(
        paths,
        run_concurrently(
            spark, [partial(read_first_line, spark, path) for path in paths]
        ),
    ):
        if line:
            paths_by_header[_parse_header(line, sep)].append(path)
    return paths_by_header


def read_tsv_lines(
    spark: SparkSession, paths: list[str], header: Sequence[str], declared: StructType
) -> DataFrame:
    """Read TSV files with one record per line, so that every file is splittable.

    Only fully quoted fields are unquoted; any other quote is literal text. Malformed lines are not dropped: a line
    with the wrong number of fields or an unparseable value is parsed best-effort and kept in ``malformed_line``.
    The result also includes each row's source ``path``.
    """
    _require_columns(header, set(declared.names))
    line = col("value")

    def unquote_cell(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unescaped).otherwise(cell)

    quote_aware_split = regexp_extract_all(
        concat(line, lit("\t")), lit(rf"({_QUOTED_CELL}|[^\t]*)\t")
    )
    cells = when(
        line.contains('"'), transform(quote_aware_split, unquote_cell)
    ).otherwise(split(line, "\t"))
    non_empty_df = spark.read.text(paths).filter(line != "")
    split_df = non_empty_df.select(
        line, with_pushdown_barrier(cells).alias("cells"), "_metadata.file_path"
    )

    raw_values = {
        field.name: nullif(get("cells", header.index(field.name)), lit(""))
        for field in declared
    }
    typed_values = {
        field.name: raw_values[field.name].try_cast(field.dataType)
        for field in declared
    }
    cast_failures = (
        raw_values[name].isNotNull() & value.isNull()
        for name, value in typed_values.items()
    )
    is_malformed = reduce(or_, cast_failures, size("cells") != len(header))
    parsed_df = split_df.filter(col("cells") != lit(list(header))).select(
        *(value.alias(name) for name, value in typed_values.items()),
        when(is_malformed, line).alias("malformed_line"),
        col("file_path").alias("path"),
    )
    return nan_to_null(parsed_df)


def _read_non_blank_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.text(paths).filter(col("value").rlike(r"[^\x00-\x20]"))


def _filter_to_member_files(
    rows: DataFrame, members_df: DataFrame, *, strict: bool
) -> DataFrame:
    """Drop rows from Bloom filter false positives. If ``strict``, fail on a malformed line in a member file."""
    matched_df = rows.join(members_df, "path")
    malformed_error = raise_error(
        format_string("Malformed line in %s: %s", "path", "malformed")
    )
    # As a filter the check would be pushed below the join, and as a plain column it would be pruned.
    return (
        matched_df.select(
            "*",
            with_pushdown_barrier(
                when(isnotnull("malformed"), malformed_error).otherwise(True)
            ),
        )
        if strict
        else matched_df
    )


def _parse_header(header: str, sep: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([header], delimiter=sep)))


def _build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema, suffixing case-insensitive duplicate names (which Spark rejects) with their index."""
    schema, seen = StructType(), set()
    for position, name in enumerate(header):
        schema.add(f"{name}#{position}" if name.lower() in seen else name, StringType())
        seen.add(name.lower())
    return schema


def _has_unclosed_quote(line: Column, sep: str) -> Column:
    """Check for a quoted field that is not closed on the same line. Quotes inside unquoted fields are literal."""
    separator_pattern = rf"\x{{{ord(sep):x}}}"
    closed_cell_pattern = (
        rf'(?:{_QUOTED_CELL}|(?!"))[^{separator_pattern}]*+{separator_pattern}'
    )
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_cell_pattern})*+(?!{_QUOTED_CELL})"'
    )


def _require_columns(header: Sequence[str], names: set[str]) -> None:
    if missing := names - set(header):
        raise ValueError(f"The files lack the columns {', '.join(sorted(missing))}")
