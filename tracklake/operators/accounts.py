"""Accounts: digests, credential matching and login statistics.

Matching is exact data matching of name and unsalted SHA-256 digest. It
mirrors how the accounts were stored and is not fit for real
authentication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import sha256_hex
from tracklake.operators.asof import as_of_max


def account_rows(signups: DataFrame) -> DataFrame:
    """``username, pwhash`` per sign-up row; the password itself is not kept."""
    return signups.select("username", sha256_hex("password").alias("pwhash"))


def digest_attempts(attempts: DataFrame) -> DataFrame:
    """``attempt_id, pwhash``: lower-case hex SHA-256 of the typed password."""
    return attempts.select("attempt_id", sha256_hex("password").alias("pwhash"))


def match_credentials(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every attempt with ``accepted``: some account has its exact name and digest.

    Duplicate account rows do not multiply attempts: the accounts are reduced
    to distinct pairs before a left join. A null password never matches.
    """
    pairs = (accounts.select("username", "pwhash").where(F.col("pwhash").isNotNull())
             .distinct().withColumn("_hit", F.lit(True)))
    typed = attempts.withColumn("pwhash", sha256_hex("password"))
    return (typed.join(pairs, ["username", "pwhash"], "left")
            .withColumn("accepted", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit"))


def failed_login_counts(checked: DataFrame) -> DataFrame:
    """Per username as typed: attempts, failures and the last attempt time."""
    return (checked.groupBy("username")
            .agg(F.count("*").alias("attempts"),
                 F.sum(F.when(~F.col("accepted"), 1).otherwise(0)).cast("long").alias("failed"),
                 F.max("attempted_at").alias("last_attempt_at")))


def visible_playlists(checked: DataFrame, registry: DataFrame) -> DataFrame:
    """Every accepted attempt paired with every registry name, repeats kept.

    Each accepted attempt sees the whole registry; the product is the
    requested output, so its size is accepted attempts times registry rows.
    The registry side is broadcast only when its size allows.
    """
    ok = checked.where("accepted").select("attempt_id")
    names = registry.select("playlist_name")
    return ok.join(names, how="cross")


def latest_log_ins(requests: DataFrame, checked: DataFrame) -> DataFrame:
    """Requests with attempt_id and logged_in_at of their user's latest accepted attempt
    up to then; both null without one. Later attempts, failed or not, change nothing."""
    last = F.struct(F.col("attempted_at").alias("logged_in_at"), "attempt_id")
    found = as_of_max(checked.where("accepted"), requests, ["username"], event_time="attempted_at", event_tie="attempt_id",
                      event_value=last, probe_time="requested_at", out="_login")
    return found.select(*requests.columns, "_login.attempt_id", "_login.logged_in_at")
