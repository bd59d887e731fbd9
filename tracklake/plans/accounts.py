"""Account jobs: loading digests into a catalog table and matching login attempts.

Matching compares the typed name and the unsalted SHA-256 digest of the
typed password with the stored rows. It mirrors how accounts were stored
and is data matching, not fit for real authentication.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import sinks
from tracklake.operators import accounts as acc
from tracklake.plans.context import Lake
from tracklake.operators.registry import check_requests
from tracklake.plans.control import REGISTRY_CTE, publish_requests, registry_of
from tracklake.sources.layers import query_catalog_table
from tracklake.config import cut_lineage

ACCOUNTS_DATABASE = "tracklake_accounts"
ACCOUNTS_COLUMNS = "username STRING, pwhash STRING"


def load_accounts_table(lake: Lake) -> str:
    """Create the accounts database and an external table if absent and append
    every sign-up's name and password digest by column name. Returns the
    table's name; each run uses a table of its own under the run folder.
    """
    table = f"{ACCOUNTS_DATABASE}.accounts_{uuid.uuid4().hex[:12]}"
    sinks.create_catalog_table(lake.spark, ACCOUNTS_DATABASE, table.split(".")[1],
                               ACCOUNTS_COLUMNS, lake.path("accounts"))
    sinks.insert_rows(acc.account_rows(lake.signups), table)
    return table


def load_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load sign-ups into the accounts catalog table, storing digests only."""
    lake = Lake(spark, root, "load_accounts")
    return spark.table(load_accounts_table(lake)).select("username", "pwhash")


def scan_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """Account rows of the earliest sign-up's username, queried with a bound parameter."""
    lake = Lake(spark, root, "scan_catalog_table")
    table = load_accounts_table(lake)
    first = (lake.signups.orderBy("signed_up_at", "username").select("username").limit(1)
             .collect())
    if not first:
        return spark.table(table).select("username", "pwhash").limit(0)
    return query_catalog_table(spark, table, "username", first[0]["username"]).select(
        "username", "pwhash")


def sha256_digest(spark: SparkSession, root: str) -> DataFrame:
    """Each login attempt's password as lower-case hex SHA-256 of its UTF-8 bytes."""
    return acc.digest_attempts(Lake(spark, root).login_attempts)


def _checked(lake: Lake) -> DataFrame:
    return acc.match_credentials(lake.login_attempts, acc.account_rows(lake.signups))


def match_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Every login attempt, accepted or not."""
    return _checked(Lake(spark, root)).select("attempt_id", "accepted")


def failed_login_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per username as typed: attempts, failures and the last attempt time."""
    return acc.failed_login_counts(_checked(Lake(spark, root)))


def visible_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted login attempt paired with every registered playlist name."""
    lake = Lake(spark, root)
    return acc.visible_playlists(_checked(lake), registry_of(lake))


def authorize_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every run request with its user's log-in and outcome; those with outcome 'ok' are published.

    Without a log-in the outcome is 'no_login', whatever playlist was asked for.
    """
    lake = Lake(spark, root, "authorize_run_requests")
    named = check_requests(latest_log_ins_of(lake), registry_of(lake))
    known = F.col("attempt_id").isNotNull()
    judged = (named.withColumn("status", F.when(known, F.col("status")).otherwise("no_login"))
              .withColumn("playlist_id", F.when(known, F.col("playlist_id"))).transform(cut_lineage))
    publish_requests(judged, lake.path("requests"))
    return judged.select("request_id", "username", "requested_at", "attempt_id", "logged_in_at", F.col("status").alias("outcome"), "playlist_id")


def latest_log_ins_of(lake: Lake) -> DataFrame:
    """Run requests with the log-in that was valid when they were made."""
    return acc.latest_log_ins(lake.run_requests, _checked(lake))


CHECKED_CTE = """
acc AS (SELECT DISTINCT username, sha256(password) AS pwhash FROM signups),
checked AS (SELECT a.attempt_id, a.username, a.attempted_at,
                   (a.password IS NOT NULL AND EXISTS (SELECT 1 FROM acc
                      WHERE acc.username = a.username AND acc.pwhash = sha256(a.password))) AS accepted
            FROM login_attempts a)
"""

ACCOUNTS_SQL = "SELECT username, sha256(password) AS pwhash FROM signups"

DIGESTS_SQL = "SELECT attempt_id, sha256(password) AS pwhash FROM login_attempts"

MATCHED_ATTEMPTS_SQL = f"WITH {CHECKED_CTE} SELECT attempt_id, accepted FROM checked"

FAILED_LOGINS_SQL = f"""
WITH {CHECKED_CTE}
SELECT username, count(*) AS attempts, count(*) FILTER (WHERE NOT accepted) AS failed,
       max(attempted_at) AS last_attempt_at
FROM checked GROUP BY username
"""

EARLIEST_ACCOUNT_SQL = """
WITH first AS (SELECT username FROM signups ORDER BY signed_up_at, username LIMIT 1)
SELECT username, sha256(password) AS pwhash FROM signups WHERE username = (SELECT username FROM first)
"""

AUTHORIZED_REQUESTS_SQL = f"""
WITH {REGISTRY_CTE}, attempts AS (SELECT a.* FROM login_attempts a JOIN ({MATCHED_ATTEMPTS_SQL}) m USING (attempt_id) WHERE m.accepted)
SELECT r.request_id, r.username, r.requested_at, arg_max(a.attempt_id, (a.attempted_at, a.attempt_id)) AS attempt_id,
       max(a.attempted_at) AS logged_in_at, CASE WHEN count(a.attempt_id) = 0 THEN 'no_login' ELSE any_value(c.status) END AS outcome,
       CASE WHEN count(a.attempt_id) > 0 THEN any_value(c.playlist_id) END AS playlist_id
FROM run_requests r JOIN checked c USING (request_id)
LEFT JOIN attempts a ON a.username = r.username AND a.attempted_at <= r.requested_at
GROUP BY r.request_id, r.username, r.requested_at
"""
