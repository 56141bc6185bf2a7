"""Artists as people: their edits, the contacts who are paid for them, and what each is owed.

Edits come as requests numbered by ``edit_no``.  They apply in that order, and in every field a NULL
or empty value keeps the earlier one, so the latest real value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import CENTS, as_cents

CONTACT_FIELDS = ["prenom", "middle", "surnom", "address", "phone", "bank_name", "bban", "notes"]


def _latest(column: str) -> Column:
    """The value of the highest edit_no that is neither NULL nor empty."""
    real = F.col(column).isNotNull() & (F.col(column).cast("string") != "")
    return F.max_by(F.col(column), F.when(real, F.col("edit_no"))).alias(column)


def contacts(requests: DataFrame) -> DataFrame:
    """One row per contact with its latest details."""
    rows = requests.where((F.col("subject") == "contact") & F.col("contact_no").isNotNull())
    return rows.groupBy("contact_no").agg(*[_latest(c) for c in CONTACT_FIELDS])


def merge_artist_edits(artists: DataFrame, requests: DataFrame) -> DataFrame:
    """Every registered artist with the name to show, the person's own names and the contact.

    An edit names an artist as registered, never by a name that another edit gives.  An edit with an
    unknown contact is refused as a whole.  Artists may end up with the same new name; they stay
    separate, as all books go by the registered one.
    """
    edits = requests.where(F.col("subject") == "artist")
    known = requests.where(F.col("subject") == "contact").select("contact_no").distinct()
    valid = edits.where(F.col("contact_no").isNull()).unionByName(
        edits.where(F.col("contact_no").isNotNull()).join(known, "contact_no", "left_semi").select(*edits.columns)
    )
    last = valid.groupBy("artist_name").agg(*[_latest(c) for c in ("new_artist_name", "prenom", "surnom", "contact_no")])
    return artists.select("artist_name").join(last, "artist_name", "left").select(
        "artist_name", F.coalesce("new_artist_name", "artist_name").alias("new_name"), "prenom", "surnom", "contact_no"
    )


def payment_list(settled: DataFrame, artists: DataFrame, people: DataFrame) -> DataFrame:
    """What each contact is owed: the balances of all their artists, negative ones included.

    ``artists`` is the result of ``merge_artist_edits``, ``people`` that of ``contacts``.  Artists
    without a contact share one row without details.  Only a positive balance with a known bank
    account can be paid.
    """
    owed = settled.select("artist_name", "balance_forward").join(artists, "artist_name")
    # A contact's artists are as few as a person can speak for; those without one are as many as
    # the label has artists.
    per_contact = owed.groupBy("contact_no").agg(
        F.sort_array(F.collect_list("new_name")).alias("artists"), as_cents(F.sum("balance_forward")).cast(CENTS).alias("balance")
    )
    return per_contact.join(people, "contact_no", "left").select(
        "contact_no", "prenom", "middle", "surnom", "address", "bank_name", "bban", "artists", "balance",
        ((F.col("balance") > 0) & F.col("bban").isNotNull()).alias("payable"),
    )
