"""Intake: registration forms, username availability and table bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import local_wall_clock
from tiffin.functions.numbers import read_count
from tiffin.functions.text import is_blank, strip_space
from tiffin.schemas import ACCOUNTS

# The signup form's e-mail rule: no white space or '@' anywhere, one '@',
# and a dot with at least one character on each side after it.
EMAIL_RULE = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"
MIN_NAME = 3


def _taken_names(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.lower(F.col("username")).alias("_key")).distinct() \
        .withColumn("_account", F.lit(True))


def register_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status of every registration form, checked in arrival order.

    The first failing check wins: a missing field, a short name, a name
    already taken (by an account, or by an earlier accepted form, case
    ignored), a bad e-mail, mismatched passwords.  Forms are sequential
    only through "taken": per lower-cased name, the first form passing
    every other check is accepted and blocks all later ones.  That first
    form is found with a grouped minimum joined back, so a popular name
    never forms one window partition.
    """
    name = strip_space(F.col("username"))
    email = strip_space(F.col("email"))
    forms = signups.select("seq", "received_at", name.alias("username"), email.alias("email"),
                           "has_password", "has_confirm", "passwords_match",
                           F.lower(name).alias("_key"))
    missing = (is_blank(F.col("username")) | is_blank(F.col("email"))
               | ~F.col("has_password") | ~F.col("has_confirm"))
    short = F.length("username") < MIN_NAME
    bad_email = ~F.col("email").rlike(EMAIL_RULE)
    mismatch = ~F.col("passwords_match")
    forms = forms.withColumn("_valid", ~(missing | short | bad_email | mismatch))
    first = (forms.filter(F.col("_valid")).groupBy("_key")
             .agg(F.min("seq").alias("_first")))
    checked = (forms.join(first, "_key", "left").join(_taken_names(accounts), "_key", "left"))
    taken = F.coalesce(F.col("_account"), F.lit(False)) | \
        (F.col("_first").isNotNull() & (F.col("_first") < F.col("seq")))
    status = (F.when(missing, "missing_field").when(short, "short_name").when(taken, "taken")
              .when(bad_email, "bad_email").when(mismatch, "mismatch").otherwise("accepted"))
    return checked.select("seq", "username", "email", status.alias("status"), "received_at")


def new_accounts(registered: DataFrame) -> DataFrame:
    """Accounts rows for accepted forms: no password is ever stored."""
    return (registered.filter(F.col("status") == "accepted").select(
        (F.floor(F.unix_micros("received_at") / 1000).cast("long")).cast("string").alias("id"),
        "username", "email", F.lit("user").alias("type"),
        F.col("received_at").alias("createdAt"),
        F.lit(None).cast("timestamp").alias("lastLogin"),
        F.lit(0).alias("orderCount"),
        F.lit(0).cast(ACCOUNTS["totalSpent"].dataType).alias("totalSpent"),
    ))


def available_usernames(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requested names of three or more characters no account uses, case ignored."""
    name = strip_space(F.col("username"))
    wanted = (signups.select("seq", name.alias("username"))
              .filter(F.length("username") >= MIN_NAME)
              .withColumn("_key", F.lower("username")))
    return wanted.join(_taken_names(accounts), "_key", "left_anti").select("seq", "username")


def book_reservations(requests: DataFrame) -> DataFrame:
    """Booking requests with their outcome: name, phone, date and time are required
    (untrimmed, so a single space passes); a past date is only flagged."""
    missing = (is_blank(F.col("name")) | is_blank(F.col("phone"))
               | is_blank(F.col("date")) | is_blank(F.col("time")))
    wanted = F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd"))
    wanted_day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.to_date(wanted))
    local_day = F.to_date(local_wall_clock(F.col("received_at")))
    return requests.select(
        "seq", "received_at", "name", "phone", "date", "time", "guests", "table",
        (~missing).alias("accepted"),
        F.when(missing, F.lit("missing_field")).alias("reject_reason"),
        (wanted_day < local_day).alias("is_past"),
    )


def reservation_demand(booked: DataFrame) -> DataFrame:
    """Accepted requests and requested seats per (date, time) slot."""
    known = F.col("guests").rlike(r"^[0-9]+\z")
    return (booked.filter(F.col("accepted")).groupBy("date", "time").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(known, read_count(F.col("guests")).cast("long"))), F.lit(0))
        .cast("long").alias("known_guests"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("unknown_guests"),
    ))
