"""Command line: ``python -m itemsight JOB (--tables FOLDER | --*-text PATH ...) [--output FOLDER] [--set NAME=VALUE ...]``.

Runs one job over a folder of Parquet tables, or (for the main analyses) over
the delimited text exports: ``--expression-text`` (patient,gene,value lines
with a ``patientid`` header), ``--patients-text`` (six-field metadata lines),
``--movies-text`` (id,title,genres), ``--ratings-text`` (user,movie,rating,
timestamp) and ``--itemsets-text`` (support<TAB>items).  The main analyses
write their text output to ``--output`` when it is given; every job shows up
to 100 rows of its result otherwise.  Submit it with ``spark-submit`` to run
on a cluster.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from itemsight import streaming
from itemsight.operators import rules as rule_ops
from itemsight.plans import cohort, controls, genes, genesets, movies, prediction, rating_history, recommendations, rules, subtypes
from itemsight.sinks import text as sink
from itemsight.sources import readers

# jobs whose result has a text layout of its own
WRITERS = {
    "cohort_marker_counts": (cohort.cohort_marker_counts, sink.count_lines),
    "frequent_gene_sets": (genesets.frequent_gene_sets, sink.itemset_lines),
    "association_rules": (rules.association_rules, sink.rule_lines),
    "cohort_gene_rules": (genesets.cohort_gene_rules, sink.rule_lines),
    "genre_average_rating": (movies.genre_average_rating, sink.average_lines),
    "genre_top_movies": (movies.genre_top_movies, sink.top_list_lines),
}


def _all_jobs() -> dict:
    jobs = {}
    for module in (cohort, controls, genes, genesets, movies, prediction, rating_history, recommendations, rules, subtypes, streaming):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "").startswith("itemsight.") and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "folder"):
                    jobs[name] = fn
    return jobs


def _from_text(spark: SparkSession, args, params: dict):
    """Run one of the main analyses on parsed text inputs."""
    def lines(path):
        if not path:
            raise SystemExit(f"{args.job} needs its text inputs (see --help)")
        return readers.scan_text(spark, path)

    if args.job in ("cohort_marker_counts", "frequent_gene_sets", "cohort_gene_rules"):
        expression = readers.parse_expression_lines(lines(args.expression_text))
        patients = readers.parse_patient_lines(lines(args.patients_text))
        if args.job == "cohort_marker_counts":
            return cohort.marker_counts(expression, patients, **params)
        confidence = params.pop("min_confidence", 0.6)
        sets = genesets.mine_gene_sets(expression, patients, **params)
        return sets if args.job == "frequent_gene_sets" else rule_ops.association_rules(sets, confidence)
    if args.job == "association_rules":
        itemsets = readers.parse_itemset_lines(lines(args.itemsets_text))
        return rule_ops.association_rules(itemsets, **params)
    if args.job in ("genre_average_rating", "genre_top_movies"):
        header = params.pop("header", False)
        catalog = readers.parse_movie_lines(lines(args.movies_text), header=header)
        ratings = readers.parse_rating_lines(lines(args.ratings_text),
                                             movie_field=params.pop("movie_field", 1), header=header)
        if args.job == "genre_average_rating":
            return movies.genre_averages(catalog, ratings)
        return movies.top_lists(catalog, ratings, **params)
    raise SystemExit(f"{args.job} reads Parquet tables only (use --tables)")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="itemsight", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, e.g. cohort_marker_counts, frequent_gene_sets, association_rules, "
                                    "genre_average_rating, genre_top_movies (any job of itemsight.plans)")
    parser.add_argument("--tables", help="folder with <table>.parquet inputs")
    for name in ("expression", "patients", "movies", "ratings", "itemsets"):
        parser.add_argument(f"--{name}-text", help=f"delimited text input for {name}")
    parser.add_argument("--output", help="folder for the result (created; must not exist): text for the main analyses, else Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    args = parser.parse_args(argv)
    params = {}
    for item in args.set:
        key, _, value = item.partition("=")
        try:
            params[key] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            params[key] = value
    spark = SparkSession.builder.appName(f"itemsight-{args.job}").getOrCreate()
    if args.tables is None:
        result = _from_text(spark, args, params)
        lines = WRITERS[args.job][1]
        if args.output:
            sink.write_lines(lines(result), args.output)
        else:
            result.show(100, truncate=False)
        return
    if args.job in WRITERS:
        job, lines = WRITERS[args.job]
        result = job(spark, args.tables, **params)
        if args.output:
            sink.write_lines(lines(result), args.output)
            return
    else:
        job = _all_jobs()[args.job]
        if args.output and "output" in inspect.signature(job).parameters:
            params["output"] = args.output
        result = job(spark, args.tables, **params)
        if args.output and "output" not in params:
            result.write.parquet(args.output)
            return
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
