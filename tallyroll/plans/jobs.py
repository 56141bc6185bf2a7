"""Jobs that keep the books in a workspace: intake, matching, posting and statements.

Each job reads its inputs, runs one Spark plan per table it writes, and leaves its output in
the workspace, so a later job starts from stored tables rather than re-running the lineage
(and a lost executor costs at most the job in flight).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyroll.functions.money import AMOUNT, CENTS
from tallyroll.operators import corrections, review
from tallyroll.operators.allocation import tag_periods
from tallyroll.operators.dimensions import TRACK_KEY, MasterData, append_new_artists
from tallyroll.operators.fees import order_totals, physical_sums
from tallyroll.operators.matching import match_staged_sales
from tallyroll.operators.posting import charge_fees_again, post_expenses, post_income, register_imports
from tallyroll.operators.statements import (
    DETAIL_COLUMNS,
    OPENING_BALANCES,
    carry_forward,
    exclude_versions,
    generate_statement,
    previous_balances,
    statement_summary,
)
from tallyroll.plans.books import Books, union_all
from tallyroll.plans.workspace import Workspace, among
from tallyroll.sources.csv import LAYOUTS
from tallyroll.sources.expenses import conform_expenses
from tallyroll.sources.sales import LINE_ID, QUARANTINE_COLUMNS, SALES_LAYOUTS, is_readable
from tallyroll.sources.schemas import (
    EXPENSE_LEDGER,
    IMPORT_REGISTRY,
    INCOME_LEDGER,
    STAGED_EXPENSES,
    STAGED_SALES,
    STATEMENT_DETAIL,
    STATEMENT_DETAIL_COLUMNS,
)
from tallyroll.sources.uploads import latest_uploads, normalized_uploads, uploaded_lines
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

IMPORT_KEY = ["distributor", "statement"]
IMPORTS = StructType([STAGED_SALES[c] for c in IMPORT_KEY])
# Staged rows and those with an unreadable date are kept in one table, in folders of their own.
STAGED_KEY = ["readable", *IMPORT_KEY]
STAGED_TABLE = StructType([*STAGED_SALES.fields, StructField("date_text", StringType()), StructField("readable", BooleanType())])
# What each import adds to the fee basis of an order.
ORDER_SUMS = StructType([
    *IMPORTS.fields, StructField("order_key", StringType()), StructField("physical_sum", AMOUNT), StructField("physical_lines", LongType()),
])

DETAIL_SCHEMA = StructType(
    [StructField("period_no", IntegerType())]
    + list(STATEMENT_DETAIL.fields)
    + [StructField("upc", STAGED_SALES["upc_id"].dataType), StructField("statement_id", STAGED_SALES["statement"].dataType)]
)


def _balanced(df: DataFrame, cols: list[str]) -> DataFrame:
    """Group rows by the partition columns of a write (few files per partition) while
    letting adaptive execution split a partition that holds too many rows."""
    return df.hint("rebalance", *cols)


def _keys(ws: Workspace, column: str, values: list) -> DataFrame:
    """A short list of values as rows."""
    return ws.spark.createDataFrame([(v,) for v in values], f"{column} {'boolean' if column == 'readable' else 'string'}")


# Master data -------------------------------------------------------------------------------

def store_master_data(ws: Workspace, md: MasterData) -> MasterData:
    """Write the loaded master-data tables and return master data reading them back."""
    with ws.together():
        return MasterData.of_tables(**{name: ws.replace(f"md_{name}", getattr(md, name)) for name in MasterData.TABLES})


def master_data(ws: Workspace, loaded: MasterData) -> MasterData:
    """The master data that postings go by: the tables kept in the workspace, with the edits made
    there, and those of ``loaded`` where it keeps none."""
    kept = {name: ws.read(f"md_{name}") for name in MasterData.TABLES if ws.holds(f"md_{name}")}
    return MasterData.of_tables(**{name: getattr(loaded, name) for name in MasterData.TABLES if name not in kept}, **kept)


def add_artists(ws: Workspace, names: DataFrame) -> DataFrame:
    """Register the ``names`` (artist_name) that are not registered yet and return the whole list.
    Only the new ones are written."""
    new = append_new_artists(ws.read("artists", names.schema), names)
    return ws.merge("artists", new, names.limit(0))


def edit_tracks(ws: Workspace, md: MasterData, edits: DataFrame) -> DataFrame:
    """Apply edits to the recordings and their links to releases, as later postings and statements
    read them; returns every recording with ``edited`` and its ``catalogs``."""
    with ws.together():
        tracks = ws.replace("edited_tracks", corrections.merge_track_edits(md, edits))
        ws.replace("md_tracks", tracks.select(*TRACK_KEY))
        ws.replace("md_track_links", tracks.select(*TRACK_KEY, F.explode("catalogs").alias("catalog_number")))
    return tracks


# Intake ------------------------------------------------------------------------------------

def stage_sales(ws: Workspace, books: Books, layouts: list[str] | None = None) -> DataFrame:
    """Stage the files of the given sales layouts of the books' feeds; see
    ``stage_normalized``.  Staging every layout starts the staged table afresh (holding exactly
    the feeds' files); staging some layouts replaces only their files."""
    everything = layouts is None
    layouts = layouts or list(SALES_LAYOUTS)
    files = []
    for layout in layouts:
        table, _ = SALES_LAYOUTS[layout]
        files.append(
            getattr(books.feeds, table).select(
                F.lit(layout).alias("distributor"), F.col("source_file").alias("statement")
            ).distinct()
        )
    normalized = union_all([books.normalized(layout) for layout in layouts])
    return stage_normalized(ws, normalized, union_all(files), fresh=everything)


def stage_normalized(ws: Workspace, normalized: DataFrame, files: DataFrame, fresh: bool = False) -> DataFrame:
    """Stage normalised sales rows, each file replacing its earlier rows (or, with ``fresh``, the
    whole staged table replaced).  Rows whose date text did not parse are quarantined: stored
    beside the others, but not staged.

    Returns per file of ``files`` (every (distributor, statement) of the input, including those that
    cleaning emptied) how many rows cleaning kept and how many are staged.  Rows are counted as
    they pass to the writer and again from what was stored, so the files are read once.
    """
    passed = Observation()
    # Staged rows come straight from the uploaded files (no shuffle), so each import's rows
    # are already together and the partitioned write needs no rebalancing.
    rows = normalized.withColumn("readable", is_readable()).select(*STAGED_TABLE.fieldNames())
    rows = rows.observe(passed, F.count_if("readable").alias("rows"))
    with ws.together():
        files = ws.replace("arrivals", files)
        if fresh:
            ws.replace("staged_sales", rows, STAGED_KEY)
            ws.replace("staged_files", files)
        else:
            ws.merge("staged_sales", rows, files, STAGED_KEY)
            ws.merge("staged_files", files, files)
    return reconcile(ws, normalized, files, passed.get["rows"])


def reconcile(ws: Workspace, normalized: DataFrame, files: DataFrame, passed: int) -> DataFrame:
    """Per file: rows kept by cleaning against rows staged.  Only partition columns are asked for,
    so the stored rows are counted from the footers of their files.  If all ``passed`` rows are
    there, each file has its own; only otherwise the cleaned rows are counted file by file."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*IMPORT_KEY).agg(F.count(F.lit(1)).alias(name))

    out = files.join(counted(staged_sales(ws), "staged_rows"), IMPORT_KEY, "left").withColumn("cleaned_rows", F.col("staged_rows"))
    out = ws.replace("reconciliation", out)
    if (out.agg(F.sum("staged_rows")).first()[0] or 0) != passed:
        out = out.drop("cleaned_rows").join(counted(normalized.where(is_readable()), "cleaned_rows"), IMPORT_KEY, "left")
    return out.select(
        *IMPORT_KEY,
        F.coalesce("cleaned_rows", F.lit(0)).cast("bigint").alias("cleaned_rows"),
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
    ).withColumn("ok", F.col("cleaned_rows") == F.col("staged_rows"))


def stage_uploads(ws: Workspace, uploads: DataFrame, fresh: bool = True) -> DataFrame:
    """Stage the uploaded CSV sales files of every layout, each in its last version; see
    ``stage_normalized``."""
    files = latest_uploads(uploads.where(F.col("source").isin(list(LAYOUTS))))
    lines = ws.replace("uploaded_lines", uploaded_lines(files), ["source"])
    normalized = union_all([normalized_uploads(lines, layout) for layout in LAYOUTS])
    names = files.select(F.col("source").alias("distributor"), F.col("file_name").alias("statement"))
    return stage_normalized(ws, normalized, names, fresh)


def stage_expenses(ws: Workspace, books: Books) -> DataFrame:
    """Stage every expense sheet of the books' feeds; see ``stage_expense_sheets``."""
    return stage_expense_sheets(ws, books.feeds.expense_feed)


def stage_expense_sheets(ws: Workspace, sheets: DataFrame) -> DataFrame:
    """Stage the lines of expense sheets (the staged table starts afresh); return per-file
    sheet rows against staged rows."""
    ws.replace("staged_expenses", conform_expenses(sheets), ["statement"])
    sheet = sheets.groupBy(F.col("source_file").alias("statement")).agg(F.count(F.lit(1)).alias("sheet_rows"))
    stored = ws.read("staged_expenses", STAGED_EXPENSES).groupBy("statement").agg(F.count(F.lit(1)).alias("staged_rows"))
    return sheet.join(stored, "statement", "left").select(
        "statement", "sheet_rows", F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows")
    ).withColumn("ok", F.col("sheet_rows") == F.col("staged_rows"))


def staged_sales(ws: Workspace, marks: list[str] = ()) -> DataFrame:
    """The staged lines, with the columns ``marks`` (booleans and line_id) if they were stored with some."""
    table = ws.read("staged_sales", _with_marks(STAGED_TABLE, marks))
    return table.where(F.coalesce("readable", F.lit(True))).select(*STAGED_SALES.fieldNames(), *marks)


def quarantine(ws: Workspace) -> DataFrame:
    """Uploaded lines with an unreadable date, which wait for their file to be sent again."""
    return ws.read("staged_sales", STAGED_TABLE).where(~F.col("readable")).select(*QUARANTINE_COLUMNS)


def staged_expenses(ws: Workspace, marks: list[str] = ()) -> DataFrame:
    return ws.read("staged_expenses", _with_marks(STAGED_EXPENSES, marks))


def rewrite_staged_sales(ws: Workspace, rows: DataFrame, marks: list[str] = ()) -> DataFrame:
    """Replace the staged lines with ``rows`` and return them as stored; quarantined lines stay."""
    rows = rows.select(*STAGED_SALES.fieldNames(), *marks, F.lit(None).cast("string").alias("date_text"), F.lit(True).alias("readable"))
    ws.merge("staged_sales", _balanced(rows, IMPORT_KEY), _keys(ws, "readable", [True, None]), STAGED_KEY)
    return staged_sales(ws, marks)


def rewrite_staged_expenses(ws: Workspace, rows: DataFrame, marks: list[str] = ()) -> DataFrame:
    ws.replace("staged_expenses", _balanced(rows.select(*STAGED_EXPENSES.fieldNames(), *marks), ["statement"]), ["statement"])
    return staged_expenses(ws, marks)


def match_stored(ws: Workspace, md: MasterData) -> DataFrame:
    """Match the staged sales and rewrite the staged table with the matched values.  Reviewers'
    corrections kept in the workspace are applied after matching, so matching again keeps them, and
    mark their lines as ``edited``."""
    matched = match_staged_sales(staged_sales(ws), md)
    if not ws.holds("line_edits"):
        return rewrite_staged_sales(ws, matched)
    return rewrite_staged_sales(ws, corrections.apply_line_edits(matched, ws.read("line_edits")), ["edited"])


def keep_line_edits(ws: Workspace, edits: DataFrame) -> None:
    """Keep reviewers' corrections of single sales lines; later ones win over earlier ones."""
    old = [ws.read("line_edits")] if ws.holds("line_edits") else []
    ws.replace("line_edits", union_all([*old, edits.select(*corrections.LINE_EDIT_COLUMNS)]))


def report_marked(ws: Workspace, name: str, rows: DataFrame, mark: str) -> None:
    """Store under ``name`` how many ``rows`` of each import carry the boolean ``mark``."""
    ws.replace(name, rows.groupBy(*IMPORT_KEY).agg(F.count_if(mark).alias("rows")))


def _with_marks(schema: StructType, marks: list[str]) -> StructType:
    return StructType(list(schema.fields) + [StructField(m, StringType() if m == LINE_ID else BooleanType()) for m in marks])


def correct_staged_sales(ws: Workspace, md: MasterData, upc_rules: list[dict], isrc_rules: list[dict]) -> None:
    """Apply both rule lists to the unmatched lines of the (matched) staged sales, store the lines
    with the mark ``corrected``, and report their number per import as ``corrected_lines``.  Album
    and track lines are in different queues, so the lists never touch the same line."""
    lines = corrections.fix_upc_by_rule(review.flag_sales(staged_sales(ws), md), upc_rules)
    lines = corrections.fix_isrc_by_rule(lines.withColumnRenamed("updated", "_upc_fixed"), isrc_rules)
    lines = lines.select(*STAGED_SALES.fieldNames(), (F.col("_upc_fixed") | F.col("updated")).alias("corrected"))
    report_marked(ws, "corrected_lines", rewrite_staged_sales(ws, lines, ["corrected"]), "corrected")


def review_summary(ws: Workspace, md: MasterData) -> DataFrame:
    """Store and return the review-queue sizes of every staged import."""
    summary = review.unmatched_sales_summary(review.flag_sales(staged_sales(ws), md))
    return ws.replace("review_summary", summary)


# Posting -----------------------------------------------------------------------------------

SOURCE_KEY = ["source", "statement"]


def _as_sources(imports: DataFrame) -> DataFrame:
    return imports.select(F.col("distributor").alias("source"), "statement")


def post_staged_income(
    ws: Workspace, md: MasterData, fee_settings: DataFrame, marks: list[str] = (), match: bool = False
) -> DataFrame:
    """Post every staged sales line and return the ledger.  The lines have been matched and reviewed
    already, or are matched on the way if ``match`` is set.

    All imports staged since the last posting are registered and take the place of their earlier
    ledger lines, also those left without a line.  An order's fee is computed from all its lines,
    whatever import brought them and when: what each import adds to an order is kept, and other
    imports that share an order with the new ones are charged again.  The staged lines are emptied.
    ``marks`` are boolean columns stored with the staged lines that the ledger shall keep.
    """
    staged = staged_sales(ws, marks)
    with ws.together():
        imports = ws.read("staged_files", IMPORTS).unionByName(staged.select(*IMPORT_KEY)).distinct()
        imports = ws.replace("posted_files", imports)
        earlier = ws.holds("income_ledger")
        before = ws.read("order_sums", ORDER_SUMS)
        sums = ws.merge("order_sums", physical_sums(staged, *IMPORT_KEY), imports)
        lines = match_staged_sales(staged, md) if match else staged
        ledger = post_income(lines, md, fee_settings, marks=marks, totals=order_totals(sums))
        ws.merge("income_ledger", _balanced(ledger, IMPORT_KEY), imports, IMPORT_KEY)
        if earlier:
            _charge_shared_orders(ws, imports, before, fee_settings)
        registry = register_imports(staged, ws.spark.createDataFrame([], STAGED_EXPENSES))
        ws.merge("import_registry", registry, _as_sources(imports))
        ws.remove("staged_sales", _keys(ws, "readable", [True, None]))
        ws.clear("staged_files")
    return income_ledger(ws, marks)


def _charge_shared_orders(ws: Workspace, imports: DataFrame, before: DataFrame, fee_settings: DataFrame) -> None:
    """Charge the other imports again that hold lines of the orders which ``imports`` have, or had."""
    sums = ws.read("order_sums")
    touched = before.join(imports, IMPORT_KEY, "left_semi").select("order_key").unionByName(
        sums.join(imports, IMPORT_KEY, "left_semi").select("order_key")
    ).distinct()
    sharing = sums.join(touched, "order_key", "left_semi").join(imports, IMPORT_KEY, "left_anti").select(*IMPORT_KEY).distinct()
    names = [list(r) for r in sharing.collect()]
    if names:
        lines = ws.read("income_ledger").where(among(IMPORT_KEY, names))
        charged = charge_fees_again(lines, fee_settings, order_totals(sums))
        ws.merge("income_ledger", _balanced(charged, IMPORT_KEY), ws.spark.createDataFrame(names, IMPORTS), IMPORT_KEY)


def retract_income(ws: Workspace, imports: DataFrame, fee_settings: DataFrame | None = None) -> None:
    """Delete imports (distributor, statement) from the income ledger and the registry.  With
    ``fee_settings``, the lines that stay are charged anew, over the orders as they now are."""
    imports = imports.select(*IMPORT_KEY)
    with ws.together():
        for name in ("income_ledger", "order_sums"):
            ws.remove(name, imports)
        ws.remove("import_registry", _as_sources(imports))
        if fee_settings is not None:
            ws.replace("income_ledger", _balanced(charge_fees_again(income_ledger(ws), fee_settings), IMPORT_KEY), IMPORT_KEY)


def post_staged_expenses(ws: Workspace, md: MasterData, marks: list[str] = ()) -> DataFrame:
    """Post every staged expense line and return the ledger; see ``post_staged_income``."""
    staged = staged_expenses(ws, marks)
    with ws.together():
        files = ws.read("staged_expense_files", StructType([STAGED_EXPENSES["statement"]])).unionByName(staged.select("statement")).distinct()
        files = ws.replace("posted_expense_files", files)
        ws.merge("expense_ledger", _balanced(post_expenses(staged, md, marks), ["statement"]), files, ["statement"])
        registry = register_imports(ws.spark.createDataFrame([], STAGED_SALES), staged)
        ws.merge("import_registry", registry, files.select(F.lit("expense").alias("source"), "statement"))
        ws.clear("staged_expenses")
        ws.clear("staged_expense_files")
    return expense_ledger(ws, marks)


def retract_expenses(ws: Workspace, statements: list[str]) -> None:
    """Delete expense files from the ledger and the registry."""
    files = _keys(ws, "statement", statements)
    with ws.together():
        ws.remove("expense_ledger", files)
        ws.remove("import_registry", files.select(F.lit("expense").alias("source"), "statement"))


def income_ledger(ws: Workspace, marks: list[str] = ()) -> DataFrame:
    return ws.read("income_ledger", _with_marks(INCOME_LEDGER, marks))


def expense_ledger(ws: Workspace, marks: list[str] = ()) -> DataFrame:
    return ws.read("expense_ledger", _with_marks(EXPENSE_LEDGER, marks))


def import_registry(ws: Workspace) -> DataFrame:
    return ws.read("import_registry", IMPORT_REGISTRY)


def posted_span(ws: Workspace) -> tuple[date, date]:
    """The first and last date of the posted lines, as the registry of imports has them: the
    default statement period.  Without a dated line, any day serves."""
    span = import_registry(ws).agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).first()
    return span["first"] or date(1970, 1, 1), span["last"] or date(1970, 1, 1)


def ledger_lines(ws: Workspace, start: date, end: date) -> tuple[DataFrame, DataFrame]:
    """The income and expense lines dated within [start, end].  The registry says which imports
    have any, and only their folders are opened."""
    near = (F.col("start_date") <= F.lit(end)) & (F.col("end_date") >= F.lit(start))
    held = import_registry(ws).where(near).select("kind", *SOURCE_KEY).collect()
    within = F.col("date").between(F.lit(start), F.lit(end))
    income = among(IMPORT_KEY, [[r.source, r.statement] for r in held if r.kind == "income"])
    expenses = among(["statement"], [[r.statement] for r in held if r.kind == "expense"])
    return income_ledger(ws).where(income & within), expense_ledger(ws).where(expenses & within)


def by_arrival(ws: Workspace, lines: DataFrame, periods: list[tuple[int, date, date]], expenses: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split posted lines into those that had arrived when the period of their date was closed, and
    those that came later.  An import arrives in the period of its last line, or after all of them."""
    last = F.lit(periods[-1][0] + 1)
    for no, _, end in reversed(periods):
        last = F.when(F.col("end_date") <= F.lit(end), F.lit(no)).otherwise(last)
    kind = "expense" if expenses else "income"
    arrived = import_registry(ws).where(F.col("kind") == kind).select(
        F.col("source").alias("distributor"), "statement", last.alias("_arrived")
    )
    key = ["statement"] if expenses else IMPORT_KEY
    tagged = tag_periods(lines, periods_frame(ws.spark, periods)).join(arrived.select(*key, "_arrived"), key)
    split = lambda late: tagged.where((F.col("_arrived") > F.col("period_no")) == F.lit(late)).select(*lines.columns)
    return split(False), split(True)


# Statements ----------------------------------------------------------------------------------

STATEMENT_REGISTRY = StructType(
    [
        StructField("statement_id", STAGED_SALES["statement"].dataType),
        StructField("period_no", IntegerType()),
        StructField("start_date", STAGED_SALES["date"].dataType),
        StructField("end_date", STAGED_SALES["date"].dataType),
        StructField("previous_statement_id", STAGED_SALES["statement"].dataType),
    ]
)


OPENING_ID = "opening_balance"


def statement_id(start: date, end: date, edition: str = "") -> str:
    """A period is registered once per date range and edition; its id names both."""
    return f"{start.isoformat()}_{end.isoformat()}" + (edition and f"_{edition}")


def periods_frame(spark, periods: list[tuple[int, date, date]]) -> DataFrame:
    return spark.createDataFrame(periods, "period_no int, start date, end date")


def store_statements(
    ws: Workspace,
    md: MasterData,
    periods: list[tuple[int, date, date]],
    opening: DataFrame,
    edition: str = "",
    previous: str | None = OPENING_ID,
    posted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Generate, store and settle consecutive periods in one pass.

    The detail of every period is written once, partitioned by statement id (a snapshot:
    later ledger changes do not alter it), in place of an earlier one of the same id, also where
    nothing is left to store.  The first period opens from the statement ``previous``, by default
    from the opening balances, and each other one from the period before.  Statements that open
    from these are settled again.  An ``edition`` names a further statement of the same periods, so
    that the earlier one stays.  ``posted`` are the income and expense lines to share out, by default
    all of the ledgers.

    Returns the settled rows with ``period_no``.
    """
    ids = {no: statement_id(start, end, edition) for no, start, end in periods}
    start, end = min(p[1] for p in periods), max(p[2] for p in periods)
    income, expenses = posted or ledger_lines(ws, start, end)
    pf = periods_frame(ws.spark, periods)
    detail = _with_ids(generate_statement(tag_periods(income, pf), tag_periods(expenses, pf), md, stored=True), ids)
    rows = [(ids[no], no, first, last, ids.get(no - 1, previous) if no != periods[0][0] else previous) for no, first, last in periods]
    keys = _keys(ws, "statement_id", list(ids.values()))
    with ws.together():
        ws.merge("statement_registry", ws.spark.createDataFrame(rows, STATEMENT_REGISTRY), keys)
        # Statements are few and large: each task writes its own file of each, without a shuffle.
        ws.merge("statement_detail", detail, keys, ["statement_id"])
        return settle_statements(ws, md.artists, opening, list(ids.values())).where(among(["statement_id"], [[i] for i in ids.values()]))


def _with_ids(rows: DataFrame, ids: dict[int, str]) -> DataFrame:
    """Add the statement id of each row's period; periods are a short parameter list."""
    pairs = [F.lit(v) for pair in ids.items() for v in pair]
    return rows.withColumn("statement_id", F.try_element_at(F.create_map(*pairs), F.col("period_no")))


def _in_order(opens_from: dict[str, str | None]) -> list[str]:
    """Statements, each after the one that it opens from."""
    order: dict[str, None] = {}
    for sid in opens_from:
        chain = []
        while sid in opens_from and sid not in order:
            if sid in chain:
                raise ValueError(f"statement {sid} would open from itself")
            chain.append(sid)
            sid = opens_from[sid]
        order |= dict.fromkeys(reversed(chain))
    return list(order)


def settle_statements(
    ws: Workspace, artists: DataFrame, opening: DataFrame, regenerated: list[str], relinked: list[str] = ()
) -> DataFrame:
    """Settle statements whose detail or predecessor changed, and all that open from them, directly
    or through others; returns the balances of all statements as stored.

    The statements form a tree by id.  Figures of regenerated ones are summed from their stored
    detail; the others keep their stored sales, advances and recoupables and only take over new
    balances.  One pass folds the whole tree for each artist.
    """
    registry = ws.read("statement_registry", STATEMENT_REGISTRY).collect()
    opens_from = {r.statement_id: r.previous_statement_id for r in registry}
    order = _in_order(opens_from)
    changed = set(regenerated) | set(relinked)
    for sid in order:
        if opens_from[sid] in changed:
            changed.add(sid)
    # Balances that the changed statements open from are folded along, but not written again.
    needed = set(changed)
    for sid in reversed(order):
        if sid in needed:
            needed.add(opens_from[sid])
    number = {sid: n for n, sid in enumerate((s for s in order if s in needed), start=1)}
    lookup = lambda values, column: F.try_element_at(F.create_map(*[F.lit(v) for pair in values.items() for v in pair]), column)

    figures = ["period_no", "artist_name", "previous_balance", "sales", "advances", "recoupables"]
    fresh = [s for s in number if s in set(regenerated)]
    parts = []
    if fresh:
        detail = ws.read("statement_detail", DETAIL_SCHEMA).where(among(["statement_id"], [[s] for s in fresh]))
        detail = detail.withColumn("period_no", lookup(number, F.col("statement_id"))).select(*DETAIL_COLUMNS)
        parts.append(statement_summary(detail, previous_balances(opening), artists, [number[s] for s in fresh]).select(*figures))
    kept = [s for s in number if s not in fresh]
    if kept:
        stored = ws.read("statement_balances").where(among(["statement_id"], [[s] for s in kept])).drop("previous_balance")
        stored = stored.join(previous_balances(opening), "artist_name", "left").withColumn("period_no", lookup(number, F.col("statement_id")))
        parts.append(stored.withColumn("previous_balance", F.coalesce("previous_balance", F.lit(0)).cast(CENTS)).select(*figures))
    from_number = {n: OPENING_BALANCES if opens_from[s] == OPENING_ID else number.get(opens_from[s]) for s, n in number.items()}
    settled = carry_forward(union_all(parts), from_number)
    settled = settled.withColumn("statement_id", lookup({n: s for s, n in number.items()}, F.col("period_no")))
    settled = settled.where(among(["statement_id"], [[s] for s in changed]))
    settled = settled.withColumn("period_no", lookup({r.statement_id: r.period_no for r in registry}, F.col("statement_id")))
    keys = _keys(ws, "statement_id", sorted(changed))
    return ws.merge("statement_balances", _balanced(settled, ["statement_id"]), keys, ["statement_id"])


def read_statement(ws: Workspace, start: date, end: date) -> DataFrame:
    """The detail of one period's statement as it was stored; no rows where none is."""
    stored = ws.read("statement_detail", DETAIL_SCHEMA)
    return stored.where(F.col("statement_id") == statement_id(start, end)).select(*STATEMENT_DETAIL_COLUMNS)


def exclude_from_statement(
    ws: Workspace, md: MasterData, period: tuple[int, date, date], skus: DataFrame, opening: DataFrame
) -> DataFrame:
    """Take the income of some editions out of a stored statement and settle it, and those that open
    from it, again; returns the statement's remaining detail."""
    _, start, end = period
    sid = statement_id(start, end)
    detail = ws.read("statement_detail", DETAIL_SCHEMA).where(F.col("statement_id") == sid)
    with ws.together():
        left = exclude_versions(detail, skus, md)
        ws.merge("statement_detail", left, _keys(ws, "statement_id", [sid]), ["statement_id"])
        settle_statements(ws, md.artists, opening, [sid])
    return read_statement(ws, start, end)


def revise_statements(ws: Workspace, opening: DataFrame, removed: list[str], predecessors: dict[str, str | None]) -> DataFrame:
    """Remove stored statements, change which one a statement opens from, and settle those concerned
    again from their stored sales, advances and recoupables.

    Statements are named by id.  A predecessor is another statement, ``OPENING_ID``, or None.  A
    statement that would open from a removed one needs a new predecessor.  Returns the balances of
    all remaining statements with ``previous_statement_id``.
    """
    rows = ws.read("statement_registry", STATEMENT_REGISTRY).collect()
    kept = {r.statement_id: r for r in rows if r.statement_id not in removed}
    opens_from = {sid: predecessors.get(sid, r.previous_statement_id) for sid, r in kept.items()}
    for sid, previous in opens_from.items():
        if previous not in (None, OPENING_ID) and previous not in kept:
            raise ValueError(f"statement {sid} cannot open from statement {previous}: name one that is kept")
    _in_order(opens_from)
    relinked = [sid for sid, r in kept.items() if opens_from[sid] != r.previous_statement_id]
    registry = [(sid, r.period_no, r.start_date, r.end_date, opens_from[sid]) for sid, r in kept.items()]
    registry = ws.spark.createDataFrame(registry, STATEMENT_REGISTRY)
    with ws.together():
        ws.replace("statement_registry", registry)
        for name in ("statement_detail", "statement_balances"):
            ws.remove(name, _keys(ws, "statement_id", removed))
        if relinked:
            settle_statements(ws, None, opening, [], relinked)
    return ws.read("statement_balances").join(registry.select("statement_id", "previous_statement_id"), "statement_id")


def balance_history(ws: Workspace) -> DataFrame:
    """Every artist's balance after each stored statement, as stored, in period order."""
    registry = ws.read("statement_registry", STATEMENT_REGISTRY).select("statement_id", "start_date", "end_date")
    return (
        ws.read("statement_balances").join(registry, "statement_id")
        .select("artist_name", "start_date", "end_date", "previous_balance", "balance_forward")
        .orderBy("artist_name", "start_date")
    )
