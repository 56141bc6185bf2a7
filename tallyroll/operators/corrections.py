"""Corrections and edits, as bulk operators: each takes a table and a DataFrame of changes
and returns the new table.

Rule lists (the UPC and ISRC fixing rules) are short, user-entered parameters; they are
compiled into one ordered CASE expression evaluated row by row, so applying them costs no
join and no shuffle.  Mappings and edits, which can be long, are applied with joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.money import AMOUNT, CENTS, PERCENT
from tallyroll.operators.common import left_lookup
from tallyroll.operators.dimensions import MasterData, bundle_per_upc, track_per_isrc
from tallyroll.operators.matching import ROW_SALT
from tallyroll.sources.schemas import STAGED_EXPENSE_COLUMNS

UPC_RULE_CRITERIA = ["version_number", "album_name", "medium", "description", "catalog_id", "distributor", "upc_id", "type"]
ISRC_RULE_CRITERIA = ["version_number", "album_name", "track_name", "medium", "description", "distributor", "upc_id", "isrc_id", "type"]


def _rule_match(rule: Mapping, criteria: list[str]) -> Column:
    """All non-NULL criteria of the rule equal the row's values; an empty rule matches."""
    cond = F.lit(True)
    for c in criteria:
        value = rule.get(c)
        if value is not None:
            cond = cond & (F.col(c) == F.lit(value))
    return cond


def _apply_rules(
    lines: DataFrame, queue_flag: Column, rules: Iterable[Mapping], criteria: list[str], target: str, new_key: str
) -> DataFrame:
    ordered = sorted(rules, key=lambda r: r["rule_no"])
    chosen = None
    for rule in ordered:
        cond = _rule_match(rule, criteria)
        chosen = F.when(cond, F.lit(rule[new_key])) if chosen is None else chosen.when(cond, F.lit(rule[new_key]))
    hit = F.lit(False)
    for rule in ordered:
        hit = hit | _rule_match(rule, criteria)
    updated = queue_flag & hit if ordered else F.lit(False)
    new_value = chosen if chosen is not None else F.lit(None)
    return lines.withColumn("updated", F.coalesce(updated, F.lit(False))).withColumn(
        target, F.when(F.col("updated"), new_value.cast("string")).otherwise(F.col(target))
    )


def fix_upc_by_rule(flagged: DataFrame, rules: Iterable[Mapping]) -> DataFrame:
    """Set the UPC of unmatched album lines from the first matching rule (lowest rule_no);
    ``updated`` marks the lines changed.  Rules hold criteria (NULL = any) and new_upc."""
    return _apply_rules(flagged, F.col("album_error"), list(rules), UPC_RULE_CRITERIA, "upc_id", "new_upc")


def fix_isrc_by_rule(flagged: DataFrame, rules: Iterable[Mapping]) -> DataFrame:
    """Set the ISRC of unmatched track lines from the first matching rule."""
    return _apply_rules(flagged, F.col("track_error"), list(rules), ISRC_RULE_CRITERIA, "isrc_id", "new_isrc")


def rules_from_frame(rules: DataFrame) -> list[dict]:
    """Read a rule list (a short parameter table) into rule dictionaries."""
    return [r.asDict() for r in rules.orderBy("rule_no").collect()]


def fix_expenses_by_rule(
    flagged: DataFrame, artist_map: DataFrame, catalog_map: DataFrame, type_map: DataFrame
) -> DataFrame:
    """Remap the names, numbers and types of expenses in the review queues.

    Maps are (old, new) DataFrames matched exactly; a NULL old value never matches.  Only
    rows in the matching queue change: artist names of unmatched-artist rows, catalog numbers
    of unmatched-catalog rows and types of unmatched-type rows.
    """
    out = flagged
    specs = [
        (artist_map, "artist_name", F.col("catalog_number").isNull() & ~F.col("artist_known")),
        (catalog_map, "catalog_number", F.col("artist_name").isNull() & ~F.col("catalog_known")),
        (type_map, "expense_type", ~F.col("type_known")),
    ]
    for i, (mapping, column, in_queue) in enumerate(specs):
        m = mapping.toDF("_old", "_new").where(F.col("_old").isNotNull()).groupBy("_old").agg(F.min("_new").alias("_new"))
        out = out.withColumn(f"_q{i}", in_queue)
        out = out.join(m, out[column] == m["_old"], "left")
        out = out.withColumn(
            column, F.when(F.col(f"_q{i}") & F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(column))
        ).drop("_old", "_new", f"_q{i}")
    return out.select(*STAGED_EXPENSE_COLUMNS)


def patch_rows(rows: DataFrame, patches: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Overwrite ``fields`` of the rows named by ``key`` with the patch values.

    A patch row sets every listed field it holds a non-NULL value for; other fields and rows
    are unchanged.  Several patches of one row all apply; where they set the same field, the one with
    the highest ``patch_no`` wins, and without such numbers the greatest value.
    """
    number = F.col("patch_no") if "patch_no" in patches.columns else F.lit(0)
    last = [F.max(F.when(F.col(f).isNotNull(), F.struct(number.alias("no"), F.col(f).alias("value"))))["value"].alias(f"_p_{f}") for f in fields]
    p = patches.groupBy(F.col(key).alias("_pkey")).agg(*last)
    out = rows.join(p, rows[key] == p["_pkey"], "left")
    for f in fields:
        out = out.withColumn(f, F.coalesce(F.col(f"_p_{f}").cast(rows.schema[f].dataType), F.col(f)))
    return out.drop("_pkey", *[f"_p_{f}" for f in fields])


LINE_EDIT_COLUMNS = ["edit_no", "distributor", "statement", "order_id", "description", "action", "new_code", "new_amount"]
EXPENSE_EDIT_COLUMNS = ["edit_no", "statement", "description", "action", "new_value"]


def _apply_edits(rows: DataFrame, edits: DataFrame, key: list[str], sets: dict[str, tuple[str, str]], deletes: str | None) -> DataFrame:
    """Apply reviewers' edits to every row that has the values of ``key``, its last column compared
    so that NULL names NULL.  ``sets`` gives per action the column to set and the column holding the
    new value, NULL included; per action the highest edit_no wins.  Adds ``edited``.

    Edits are summed up per key first, so a row meets one row of edits, however many there are.
    """
    known = edits.where(F.col("action").isin([*sets, *([deletes] if deletes else [])]))
    last = known.groupBy(*[F.col(c).alias(f"_e_{c}") for c in key]).agg(
        *[F.max_by(F.when(F.col("action") == a, F.struct(F.col(value).alias("value"))), F.when(F.col("action") == a, F.col("edit_no"))).alias(f"_{a}")
          for a, (_, value) in sets.items()],
        F.bool_or(F.col("action") == F.lit(deletes)).alias("_delete"),
    )
    same = reduce(and_, [rows[c] == last[f"_e_{c}"] for c in key[:-1]]) & rows[key[-1]].eqNullSafe(last[f"_e_{key[-1]}"])
    out = rows.join(last, same, "left")
    if deletes:
        out = out.where(~F.coalesce("_delete", F.lit(False)))
    named = reduce(or_, [F.col(f"_{a}").isNotNull() for a in sets])
    out = out.withColumn("edited", named)
    for action, (column, _) in sets.items():
        new = F.col(f"_{action}")
        out = out.withColumn(column, F.when(new.isNotNull(), new["value"].cast(rows.schema[column].dataType)).otherwise(F.col(column)))
    return out.select(*rows.columns, "edited")


def apply_line_edits(matched: DataFrame, edits: DataFrame) -> DataFrame:
    """Matched sales lines after reviewers' edits, with ``edited``.

    An edit names lines by distributor, statement, order_id and description.  Its action sets the UPC
    (``upc``), the ISRC (``isrc``) or the amount (``refund``), or removes the line (``delete``).
    """
    sets = {"upc": ("upc_id", "new_code"), "isrc": ("isrc_id", "new_code"), "refund": ("amount", "new_amount")}
    return _apply_edits(matched, edits, ["distributor", "statement", "order_id", "description"], sets, "delete")


def apply_expense_edits(staged: DataFrame, edits: DataFrame) -> DataFrame:
    """Staged expense lines after reviewers' edits, with ``edited``.  An edit names lines by statement
    and description; its action sets the artist, the release (``catalog``) or the type."""
    sets = {"artist": ("artist_name", "new_value"), "catalog": ("catalog_number", "new_value"), "type": ("expense_type", "new_value")}
    return _apply_edits(staged, edits, ["statement", "description"], sets, None)


def fix_opening_balances(opening_feed: DataFrame, fixes: DataFrame, md: MasterData) -> DataFrame:
    """Assign written names to registered artists, then mark every row whose name is now a
    registered artist as known.  Fixes are (written_name, artist_name)."""
    registered = md.artists.select(F.col("artist_name").alias("_target"))
    valid = (
        fixes.join(registered, fixes["artist_name"] == registered["_target"], "left_semi")
        .groupBy(F.col("written_name").alias("_written"))
        .agg(F.min("artist_name").alias("_fixed"))
    )
    out = opening_feed.join(valid, opening_feed["artist_name"] == valid["_written"], "left")
    out = out.withColumn("artist_name", F.coalesce("_fixed", "artist_name")).drop("_written", "_fixed")
    known = md.artists.select("artist_name", F.lit(True).alias("known"))
    return out.join(known, "artist_name", "left").select(
        "artist_name", "balance_forward", F.coalesce("known", F.lit(False)).alias("known")
    )


def merge_catalog_edits(catalogs_per_number: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert release edits: an empty or NULL edited value keeps the existing one; unknown
    numbers are inserted as given."""
    e = edits.select(
        "catalog_number", F.col("catalog_name").alias("_e_name"), F.col("artist_name").alias("_e_artist")
    ).dropDuplicates(["catalog_number"])
    old = catalogs_per_number.select("catalog_number", "catalog_name", "artist_name", F.lit(True).alias("_exists"))
    merged = old.join(e, "catalog_number", "full")

    def pick(new: str, cur: str) -> Column:
        keep = F.col(new).isNull() | (F.col(new) == "")
        return F.when(F.col("_exists").isNull(), F.col(new)).when(keep, F.col(cur)).otherwise(F.col(new))

    return merged.select(
        "catalog_number",
        pick("_e_name", "catalog_name").alias("catalog_name"),
        pick("_e_artist", "artist_name").alias("artist_name"),
    )


def merge_fee_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite each changed distributor's percentage, flat fee and limit (NULL included);
    unchanged distributors keep theirs and new ones are added."""
    c = changes.select(
        "distributor_name",
        F.col("order_percentage").cast(PERCENT).alias("_pct"),
        F.col("order_fee").cast(CENTS).alias("_fee"),
        F.col("order_limit").cast(CENTS).alias("_lim"),
        F.lit(True).alias("_changed"),
    ).dropDuplicates(["distributor_name"])
    merged = settings.join(c, "distributor_name", "full")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return merged.select(
        "distributor_name",
        F.when(changed, F.col("_pct")).otherwise(F.col("order_percentage")).alias("order_percentage"),
        F.when(changed, F.col("_fee")).otherwise(F.col("order_fee")).alias("order_fee"),
        F.when(changed, F.col("_lim")).otherwise(F.col("order_limit")).alias("order_limit"),
    )


def delete_artists(md: MasterData, names: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete artists with their tracks unless a release still names them.

    Returns (report, artists, tracks, track_links): the report has one row per given
    registered name with ``blocked``, ``deleted`` and ``tracks_removed``.
    """
    asked = names.select("artist_name").distinct().join(md.artists, "artist_name", "left_semi")
    blockers = md.catalogs.select("artist_name").distinct().withColumn("blocked", F.lit(True))
    status = asked.join(blockers, "artist_name", "left").select(
        "artist_name", F.coalesce("blocked", F.lit(False)).alias("blocked")
    )
    gone = status.where(~F.col("blocked")).select("artist_name")
    track_counts = md.tracks.join(gone, "artist_name", "left_semi").groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("tracks_removed")
    )
    report = status.join(track_counts, "artist_name", "left").select(
        "artist_name",
        "blocked",
        (~F.col("blocked")).alias("deleted"),
        F.coalesce("tracks_removed", F.lit(0)).cast("bigint").alias("tracks_removed"),
    )
    artists = md.artists.join(gone, "artist_name", "left_anti")
    tracks = md.tracks.join(gone, "artist_name", "left_anti")
    links = md.track_links.join(gone, "artist_name", "left_anti")
    return report, artists, tracks, links


def replace_bundle_members(bundle_links: DataFrame, new_members: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace the members of the bundles named in ``new_members``; others are untouched.
    Unknown SKUs drop out and member counts are recomputed."""
    named = new_members.select("bundle_number").distinct()
    kept = bundle_links.join(named, "bundle_number", "left_anti").select("bundle_number", "version_number")
    fresh = (
        new_members.select("bundle_number", "version_number")
        .distinct()
        .join(versions.select("version_number"), "version_number", "left_semi")
    )
    pairs = kept.unionByName(fresh).distinct()
    counts = pairs.groupBy("bundle_number").agg(F.count(F.lit(1)).alias("member_count"))
    return pairs.join(counts, "bundle_number").select("bundle_number", "version_number", "member_count")


def split_pending_bundles(matched: DataFrame, md: MasterData) -> DataFrame:
    """Split staged bundle lines (by UPC) into member-edition lines on gross amounts.

    A split line keeps quantity, divides the amount equally (to 18 places) and loses UPC,
    ISRC, names and notes.  Lines of a bundle without members are dropped.
    """
    owners = bundle_per_upc(md.bundles).select(F.col("upc").alias("_bupc"), F.col("bundle_number").alias("_bundle"))
    tagged = left_lookup(matched, owners, F.col("upc_id"), "_bupc", ROW_SALT)
    links = md.bundle_links.select(F.col("bundle_number").alias("_lb"), F.col("version_number").alias("_member"), "member_count")
    keyed = tagged.withColumn("_bk", F.coalesce(F.col("_bundle"), F.concat(F.lit("\u0001"), F.xxhash64(*ROW_SALT).cast("string"))))
    joined = keyed.join(links, keyed["_bk"] == links["_lb"], "left")
    is_bundle = F.col("_bundle").isNotNull()
    out = joined.where(~is_bundle | F.col("_member").isNotNull())
    for c in ["upc_id", "isrc_id", "album_name", "track_name", "notes"]:
        out = out.withColumn(c, F.when(is_bundle, F.lit(None).cast("string")).otherwise(F.col(c)))
    out = out.withColumn("version_number", F.when(is_bundle, F.col("_member")).otherwise(F.col("version_number")))
    out = out.withColumn(
        "amount",
        F.when(is_bundle, F.round(F.col("amount") / F.col("member_count").cast("decimal(10,0)"), 18))
        .otherwise(F.col("amount"))
        .cast(AMOUNT),
    )
    return out.drop("_bundle", "_bk", "_lb", "_member", "member_count")


def _share_of(part: Column, amount: Column, whole: Column) -> Column:
    """part / whole x amount of three cent amounts, to 18 places.  Divided like on paper, ten
    digits at a time, so that large products keep every place."""
    cents = lambda c: (F.abs(c) * 100).cast("decimal(19,0)")
    total, by = cents(part) * cents(amount), cents(whole)

    def divided(number: Column) -> tuple[Column, Column]:
        rest = number % by
        return ((number - rest) / by).cast("decimal(28,0)"), rest.cast("decimal(19,0)")

    digits, rest = divided(total.cast("decimal(38,0)"))
    share = (digits.cast("decimal(14,0)") * F.lit(Decimal("0.01"))).cast("decimal(36,22)")
    for places in (12, 22):
        digits, rest = divided(rest * F.lit(Decimal(10**10)))
        share = share + (digits.cast("decimal(10,0)") * F.lit(Decimal(1).scaleb(-places))).cast("decimal(36,22)")
    negative = ((part < 0).cast("int") + (amount < 0).cast("int") + (whole < 0).cast("int")) % 2 == 1
    return F.round(F.when(negative, -share).otherwise(share), 18)


def prorate_reversals(store_sales: DataFrame) -> DataFrame:
    """Spread a transaction's payout change over its reversal lines by item total.

    new_net = item_total / T x C to 18 places, where T and C are the transaction's sums of
    item total and payout change over its reversal lines; NULL when T is 0 or NULL.
    """
    rev = store_sales.where(F.col("item_type") == "reversal")
    sums = rev.groupBy("source_file", "bandcamp_transaction_id").agg(
        F.sum("item_total").alias("_t"), F.sum("change_to_payout_balance").alias("_c")
    )
    joined = rev.join(sums, ["source_file", "bandcamp_transaction_id"])
    new_net = F.when(F.col("_t") != 0, _share_of(F.col("item_total"), F.col("_c"), F.col("_t")))
    return joined.select("source_file", "bandcamp_transaction_id", "item_total", new_net.cast(AMOUNT).alias("new_net"))


def merge_track_edits(md: MasterData, edits: DataFrame) -> DataFrame:
    """Every recording after a batch of edits, whether it was ``edited``, and the ``catalogs`` it
    is linked to, which an edit never changes.

    An edit names a recording by ISRC and track name as they were before the batch and sets all
    four values, NULL included; of several edits of one recording the highest edit_no wins.
    """
    new = {"isrc": "new_isrc", "track_name": "new_track_name", "track_number": "new_track_number", "artist_name": "new_artist_name"}
    last = (
        edits.groupBy(F.col("isrc").alias("_isrc"), F.col("track_name").alias("_name"))
        .agg(F.max_by(F.struct(*new.values()), "edit_no").alias("_edit"))
    )
    links = md.track_links.groupBy(*[F.col(c).alias(f"_l_{c}") for c in new]).agg(F.sort_array(F.collect_set("catalog_number")).alias("catalogs"))
    tracks = md.tracks.select(*new)
    linked = tracks.join(links, reduce(and_, [tracks[c].eqNullSafe(links[f"_l_{c}"]) for c in new]), "left")
    merged = linked.join(last, (F.col("isrc") == F.col("_isrc")) & (F.col("track_name") == F.col("_name")), "left")
    edited = F.col("_isrc").isNotNull()
    return merged.select(
        *[F.when(edited, F.col(f"_edit.{n}")).otherwise(F.col(c)).alias(c) for c, n in new.items()],
        edited.alias("edited"), F.coalesce("catalogs", F.array().cast("array<string>")).alias("catalogs"),
    )


def follow_track_edits(ledger: DataFrame, tracks: DataFrame, edits: DataFrame) -> DataFrame:
    """Posted lines with the artists that edits give to their recordings.  A line stays with the
    recording it was posted to, also if that one's ISRC changes."""
    last = edits.groupBy("isrc", "track_name").agg(F.max_by(F.struct("new_artist_name"), "edit_no").alias("_edit"))
    moved = track_per_isrc(tracks).join(last, ["isrc", "track_name"]).select(
        F.col("isrc").alias("_isrc"), F.col("_edit.new_artist_name").alias("_new_artist"), F.lit(True).alias("_moved")
    )
    lines = left_lookup(ledger, moved, F.col("isrc"), "_isrc", ROW_SALT)
    artist = F.when(F.col("_moved"), F.col("_new_artist")).otherwise(F.col("track_artist"))
    return lines.withColumn("track_artist", artist).select(*ledger.columns)


def merge_bundle_edits(md: MasterData, requests: DataFrame) -> DataFrame:
    """Every bundle after a batch of edits: old_number, bundle_number, bundle_name, upc, the sorted
    SKUs of its ``members`` and whether it was ``edited``.

    An edit names a bundle by its number before the batch and overwrites everything, NULL included;
    of several edits of one bundle the highest edit_no wins.  An edited bundle becomes one row, even
    if the sheets list it several times.  Members that are not known editions drop out.
    """
    new = F.struct("new_bundle_number", "new_bundle_name", "new_upc", "members")
    last = (
        requests.where(F.col("subject") == "bundle").groupBy("bundle_number").agg(F.max_by(new, "edit_no").alias("_e"))
        .join(md.bundles.select("bundle_number").distinct(), "bundle_number", "left_semi")
    )
    listed = last.select("bundle_number", F.explode("_e.members").alias("version_number")).join(
        md.versions.select("version_number"), "version_number", "left_semi"
    )

    def members(links: DataFrame) -> DataFrame:
        return links.groupBy("bundle_number").agg(F.sort_array(F.collect_set("version_number")).alias("_members"))

    found = F.coalesce("_members", F.array().cast("array<string>")).alias("members")
    edited = last.join(members(listed), "bundle_number", "left").select(
        F.col("bundle_number").alias("old_number"), F.col("_e.new_bundle_number").alias("bundle_number"),
        F.col("_e.new_bundle_name").alias("bundle_name"), F.col("_e.new_upc").alias("upc"), found, F.lit(True).alias("edited"),
    )
    others = md.bundles.join(last, "bundle_number", "left_anti").join(members(md.bundle_links), "bundle_number", "left").select(
        F.col("bundle_number").alias("old_number"), "bundle_number", "bundle_name", "upc", found, F.lit(False).alias("edited")
    )
    return edited.unionByName(others)


def replace_versions(md: MasterData, edits: DataFrame, sold: DataFrame) -> DataFrame:
    """Every edition after the releases named in ``edits`` got the lists of editions given there.

    Edits of unknown releases, or of an edition of another release, count for nothing; of several
    edits of one SKU the highest edit_no wins.  A release that would lose an edition which is in
    a bundle or among the ``sold`` version numbers keeps its old editions, marked ``refused``.
    """
    owners = md.versions.select("version_number", F.col("catalog_number").alias("_owner"))
    valid = (
        edits.join(md.catalogs.select("catalog_number").distinct(), "catalog_number", "left_semi")
        .join(owners, "version_number", "left")
        .where(F.col("_owner").isNull() | (F.col("_owner") == F.col("catalog_number")))
    )
    values = ["version_name", "upc", "format", "catalog_number"]
    listed = valid.groupBy("version_number").agg(F.max_by(F.struct(*values), "edit_no").alias("_e")).select("version_number", "_e.*")
    named = listed.select("catalog_number").distinct()
    leaving = md.versions.join(named, "catalog_number", "left_semi").join(listed, "version_number", "left_anti")
    in_use = md.bundle_links.select("version_number").unionByName(sold.select("version_number")).distinct()
    kept = leaving.join(in_use, "version_number", "left_semi").select("catalog_number").distinct()
    releases = named.join(kept.withColumn("_kept", F.lit(True)), "catalog_number", "left").select(
        "catalog_number", F.coalesce("_kept", F.lit(False)).alias("refused")
    )
    old = md.versions.join(releases, "catalog_number", "left").where(F.coalesce("refused", F.lit(True)))
    new = listed.join(releases.where(~F.col("refused")), "catalog_number")
    return old.unionByName(new).select("version_number", *values, F.coalesce("refused", F.lit(False)).alias("refused"))


def deletable_products(
    md: MasterData, releases: DataFrame, bundles: DataFrame, income: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Which of the given releases (by catalog_number) and bundles (by bundle_number) can be
    deleted: those that no row refers to.  One row per product given that exists.

    A release is referred to by its editions, track links and posted expenses, a bundle by its
    posted sales; a bundle's memberships go with it.
    """
    number = lambda df, column: df.select(F.col(column).alias("number"))
    count = lambda df, name: df.groupBy("number").agg(F.count(F.lit(1)).alias(name))

    def asked(kind: str, given: DataFrame, existing: DataFrame, column: str, users: DataFrame) -> DataFrame:
        chosen = number(existing, column).join(number(given, column), "number", "left_semi").distinct()
        return chosen.join(count(users, "refs"), "number", "left").select(
            F.lit(kind).alias("kind"), "number", F.coalesce("refs", F.lit(0)).alias("refs")
        )

    release_users = number(md.versions, "catalog_number").unionByName(number(md.track_links, "catalog_number"))
    release_users = release_users.unionByName(number(expenses, "catalog_number"))
    status = asked("release", releases, md.catalogs, "catalog_number", release_users).unionByName(
        asked("bundle", bundles, md.bundles, "bundle_number", number(income, "bundle_number"))
    ).withColumn("deleted", F.col("refs") == 0)
    members = count(number(md.bundle_links, "bundle_number"), "_members").withColumn("kind", F.lit("bundle"))
    return status.join(members, ["kind", "number"], "left").select(
        *status.columns, F.when(F.col("deleted"), F.coalesce("_members", F.lit(0))).otherwise(0).cast("bigint").alias("members_removed")
    )


def delete_products(md: MasterData, report: DataFrame) -> dict[str, DataFrame]:
    """The release, bundle and member tables without the products that ``report`` marks as
    deleted (see ``deletable_products``)."""
    gone = lambda kind, column: report.where(F.col("deleted") & (F.col("kind") == kind)).select(F.col("number").alias(column))
    return {
        "catalogs": md.catalogs.join(gone("release", "catalog_number"), "catalog_number", "left_anti"),
        "bundles": md.bundles.join(gone("bundle", "bundle_number"), "bundle_number", "left_anti"),
        "bundle_links": md.bundle_links.join(gone("bundle", "bundle_number"), "bundle_number", "left_anti"),
    }
