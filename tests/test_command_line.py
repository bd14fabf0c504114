"""The command line on text exports, file in to file out.

The input lines are the made-up golden files of ``test_golden_files``."""

from __future__ import annotations

import os

from itemsight.__main__ import main
from tests.test_golden_files import EXPRESSION, MOVIES, PATIENTS, RATINGS


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as handle:
        handle.write(text)
    return path


def _read(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f)).read() for f in parts).splitlines()


def test_cohort_jobs_from_text(spark, scratch):
    expr = _write(scratch, "expression.txt", EXPRESSION)
    pats = _write(scratch, "metadata.txt", PATIENTS)
    counts = os.path.join(scratch, "counts")
    main(["cohort_marker_counts", "--expression-text", expr, "--patients-text", pats, "--output", counts])
    assert _read(counts) == ["breast-cancer\t3", "leukemia\t2", "lymphoma\t1", "prostate-cancer\t1"]
    sets = os.path.join(scratch, "sets")
    main(["frequent_gene_sets", "--expression-text", expr, "--patients-text", pats, "--output", sets,
          "--set", "min_support=0.3", "--set", "max_size=4"])
    assert _read(sets)[:3] == ["5\t42", "4\t7", "3\t7\t42"]
    found = os.path.join(scratch, "rules")
    main(["association_rules", "--itemsets-text", sets, "--output", found])
    assert _read(found)[-1] == "7 42\t9\t0.6666667"


def test_movie_jobs_from_text(spark, scratch):
    catalog = _write(scratch, "movies.csv", MOVIES)
    ratings = _write(scratch, "ratings.csv", RATINGS)
    out = os.path.join(scratch, "averages")
    main(["genre_average_rating", "--movies-text", catalog, "--ratings-text", ratings, "--output", out])
    assert sorted(_read(out)) == ["(no genres listed),0.5", "Comedy,4.0", "Drama,3.5"]
