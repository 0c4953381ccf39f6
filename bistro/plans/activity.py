"""Repository activity: branch heads and first commits, and pull requests into the main branch.

Branch, commit and pull-request listings are landed records with nested fields. Every branch
appears in the result, with zero counts and null authors when nothing is listed for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.operators.joins import child_totals
from bistro.session import cut_lineage, scratch_path, table_path
from bistro.sources.files import read_landed, write_csv

BRANCH_SCHEMA = "name string, commit struct<sha: string>"
COMMIT_SCHEMA = "sha string, branch string, commit struct<author: struct<name: string, date: timestamp_ntz>>"
PULL_SCHEMA = ("url string, number bigint, head struct<ref: string>, base struct<ref: string>, state string, "
               "created_at timestamp_ntz, merged_at timestamp_ntz, additions bigint, deletions bigint, changed_files bigint")
MAIN_BRANCH = "main"


def load_activity(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Branches, commits and pull requests, read with their declared nested schemas."""
    return (read_landed(spark, table_path(data_dir, "repo_branches"), BRANCH_SCHEMA),
            read_landed(spark, table_path(data_dir, "repo_commits"), COMMIT_SCHEMA),
            read_landed(spark, table_path(data_dir, "pull_requests"), PULL_SCHEMA))


def flatten_commits(commits: DataFrame) -> DataFrame:
    """Commit rows with the nested author name and date lifted to columns."""
    return commits.select("sha", "branch", F.col("commit.author.name").alias("author"),
                          F.col("commit.author.date").alias("date"))


def head_commits(flat: DataFrame, branches: DataFrame) -> DataFrame:
    """Author and date of each branch head, looked up among all listed commits.

    The listing is first narrowed to head shas (semi join), then one row per sha is kept: the
    latest date, then the smallest author name; undated rows lose.
    """
    heads = branches.select(F.col("commit.sha").alias("sha")).distinct()
    listed = flat.join(heads, on="sha", how="left_semi")
    before_epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("date")
    rank = F.struct(F.col("date").isNull().alias("n"), before_epoch.alias("d"), F.col("author").alias("a"))
    return listed.groupBy("sha").agg(F.min_by(F.struct("author", "date"), rank).alias("_h")) \
        .select("sha", F.col("_h.author").alias("last_author"), F.col("_h.date").alias("last_date"))


def branch_firsts(flat: DataFrame) -> DataFrame:
    """Per branch: the earliest listed commit (ties by smallest sha) and the distinct commits listed."""
    rank = F.struct(F.col("date").isNull().alias("n"), F.col("date").alias("d"), F.col("sha").alias("s"))
    return flat.groupBy("branch").agg(
        F.min_by(F.struct("author", "date"), rank).alias("_f"), F.count_distinct("sha").alias("commit_count")) \
        .select("branch", F.col("_f.author").alias("first_author"), F.col("_f.date").alias("first_date"), "commit_count")


def branch_activity(branches: DataFrame, commits: DataFrame) -> DataFrame:
    """Per branch: head commit author and date, oldest listed commit, distinct commits listed."""
    flat = flatten_commits(commits)
    heads = head_commits(flat, branches)
    b = branches.select(F.col("name").alias("branch"), F.col("commit.sha").alias("sha"))
    out = b.join(heads, on="sha", how="left").join(branch_firsts(flat), on="branch", how="left")
    return out.select("branch", "last_author", "last_date", "first_author", "first_date",
                      F.coalesce("commit_count", F.lit(0)).cast("long").alias("commit_count"))


def branch_audit(branches: DataFrame, commits: DataFrame, pulls: DataFrame, base: str = MAIN_BRANCH) -> DataFrame:
    """Branch activity plus counts and change totals of each branch's pull requests into ``base``."""
    activity = branch_activity(branches, commits)
    into = pulls.where(F.col("base.ref") == base).select(
        F.col("head.ref").alias("_head"), "state", "merged_at", "additions", "deletions", "changed_files")
    totals = child_totals(
        activity, into, "branch", "_head", ["additions", "deletions", "changed_files"],
        counts={"pr_count": F.lit(True), "pr_merged": F.col("merged_at").isNotNull(),
                "pr_closed_unmerged": (F.col("state") == "closed") & F.col("merged_at").isNull()})
    return totals.select("branch", "last_author", "last_date", "first_author", "first_date", "commit_count",
                         "pr_count", "pr_merged", "pr_closed_unmerged", "additions", "deletions", "changed_files")


def branch_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch activity of the landed listings in ``data_dir``."""
    branches, commits, _ = load_activity(spark, data_dir)
    return branch_activity(branches, commits)


def branch_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audit table, also written as CSV with a header. It is checkpointed, so it is computed once."""
    branches, commits, pulls = load_activity(spark, data_dir)
    audit = cut_lineage(branch_audit(branches, commits, pulls))
    write_csv(audit, out_dir or scratch_path(spark, "branch-audit"))
    return audit


def pull_request_counts(pulls: DataFrame) -> DataFrame:
    """Pull requests per target branch: total, merged, closed without merging, open."""
    merged = F.col("merged_at").isNotNull()
    return pulls.groupBy(F.col("base.ref").alias("base_ref")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(merged).alias("merged"),
        F.count_if((F.col("state") == "closed") & ~merged).alias("closed_unmerged"),
        F.count_if(F.col("state") == "open").alias("open"))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

BRANCH_ACTIVITY_SQL = """
WITH f AS (SELECT sha, branch, "commit".author.name AS author, "commit".author.date AS date FROM repo_commits),
h AS (SELECT sha, FIRST(author ORDER BY date DESC NULLS LAST, author ASC NULLS FIRST) AS last_author,
             FIRST(date ORDER BY date DESC NULLS LAST, author ASC NULLS FIRST) AS last_date FROM f GROUP BY sha),
b AS (SELECT branch, FIRST(author ORDER BY date ASC NULLS LAST, sha) AS first_author,
             FIRST(date ORDER BY date ASC NULLS LAST, sha) AS first_date, COUNT(DISTINCT sha) AS commit_count
      FROM f GROUP BY branch)
SELECT r.name AS branch, h.last_author, h.last_date, b.first_author, b.first_date, COALESCE(b.commit_count, 0) AS commit_count
FROM repo_branches r LEFT JOIN h ON h.sha = r."commit".sha LEFT JOIN b ON b.branch = r.name"""

BRANCH_AUDIT_SQL = f"""
WITH a AS ({BRANCH_ACTIVITY_SQL}),
p AS (SELECT head.ref AS branch, COUNT(*) AS pr_count, COUNT(*) FILTER (WHERE merged_at IS NOT NULL) AS pr_merged,
             COUNT(*) FILTER (WHERE state = 'closed' AND merged_at IS NULL) AS pr_closed_unmerged,
             CAST(SUM(additions) AS BIGINT) AS additions, CAST(SUM(deletions) AS BIGINT) AS deletions,
             CAST(SUM(changed_files) AS BIGINT) AS changed_files
      FROM pull_requests WHERE base.ref = 'main' GROUP BY 1)
SELECT a.*, COALESCE(pr_count, 0) AS pr_count, COALESCE(pr_merged, 0) AS pr_merged,
       COALESCE(pr_closed_unmerged, 0) AS pr_closed_unmerged, COALESCE(additions, 0) AS additions,
       COALESCE(deletions, 0) AS deletions, COALESCE(changed_files, 0) AS changed_files
FROM a LEFT JOIN p USING (branch)"""

PULL_REQUEST_COUNTS_SQL = """
SELECT base.ref AS base_ref, COUNT(*) AS total, COUNT(*) FILTER (WHERE merged_at IS NOT NULL) AS merged,
       COUNT(*) FILTER (WHERE state = 'closed' AND merged_at IS NULL) AS closed_unmerged,
       COUNT(*) FILTER (WHERE state = 'open') AS open
FROM pull_requests GROUP BY 1"""
