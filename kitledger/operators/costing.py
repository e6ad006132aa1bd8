"""Product costing and finance: stored, purchase and BOM costs, the cost waterfall, COGS and the P&L."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.functions.company import COMPANY_NAMES, company_label
from kitledger.functions.dates import lit_date
from kitledger.functions.uom import convert_uom
from kitledger.operators.orders import is_external, is_firm, order_lines, starts_with_ship

COMPANY_IDS = tuple(COMPANY_NAMES)
COGS_ACCOUNT = ("500100", "Cost of Goods Sold")

# Ordered, case-sensitive LIKE rules naming the company of a product category
# (first match wins).  Categories follow "Department > Family".
DEFAULT_CATEGORY_RULES = (
    ("Home%", 1),
    ("Outdoor%", 2),
    ("Kitchen%", 3),
    ("Pet%", 4),
    ("Crafts%", 5),
    ("Raw%", 6),
    ("Gift%", 1),
)


def system_product_cost(products: DataFrame, fill_zero: bool = False,
                        company_ids=COMPANY_IDS) -> DataFrame:
    """One stored cost per SKU and company.

    Sparse: the least non-NULL cost per (code, company).  Dense: every code
    for each listed company with 0 where none is stored; the company list is
    generated per product row (an array explode), not by a join.
    """
    sparse = (products.select("code", F.explode("costs").alias("c"))
              .filter(F.col("c.cost").isNotNull())
              .groupBy(F.col("code").alias("product_code"), F.col("c.company_id").alias("company_id"))
              .agg(F.min("c.cost").alias("cost")))
    if not fill_zero:
        return sparse
    grid = products.select(F.col("code").alias("product_code"),
                           F.explode(F.array(*[F.lit(c).cast("long") for c in company_ids])).alias("company_id"))
    return (grid.join(sparse, ["product_code", "company_id"], "left")
            .select("product_code", "company_id", F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost")))


def average_purchase_cost(purchase_orders: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Unweighted mean supplier invoice price per default unit, by company and SKU.

    Supplier invoice lines point at a PO line; migrated copies share line
    ids, so PO lines are first reduced to one unit per id.
    """
    po_units = (purchase_orders.select(F.explode("lines").alias("l"))
                .filter(F.col("l.line_type") == "purchase")
                .groupBy(F.col("l.id").alias("purchase_line_id"))
                .agg(F.min("l.uom_name").alias("unit")))
    lines = (invoices.filter(F.col("invoice_type") == "in")
             .select("company_id", F.explode("lines").alias("l"))
             .filter(F.col("l.type") == "sale")
             .select("company_id", F.col("l.product_code").alias("product_code"),
                     F.col("l.unit_price").alias("unit_price"),
                     F.col("l.purchase_line_id").alias("purchase_line_id")))
    units = products.select(F.col("code").alias("product_code"), F.col("default_uom_name").alias("_d"),
                            F.lit(True).alias("_known"))
    priced = (lines.join(po_units, "purchase_line_id").join(units, "product_code", "left")
              .withColumn("_div", convert_uom(F.lit(1.0), F.col("unit"), F.col("_d")))
              .withColumn("per_unit", F.when(F.col("_known"), F.try_divide(F.col("unit_price"), F.col("_div")))))
    return (priced.groupBy("company_id", "product_code")
            .agg(F.avg("per_unit").alias("avg_cost"), F.count("per_unit").alias("lines"))
            .filter(F.col("lines") > 0))


def input_unit_costs(products: DataFrame) -> DataFrame:
    """Each product's stored cost at the lowest company id that has one."""
    sparse = system_product_cost(products)
    return (sparse.groupBy("product_code")
            .agg(F.min_by("cost", "company_id").alias("cost")))


def bom_cost_rollup(boms: DataFrame, products: DataFrame) -> DataFrame:
    """Single-level cost of each active BOM, with orphan inputs and an integrity score."""
    inputs = (boms.filter(F.col("active"))
              .select(F.col("id").alias("bom_id"), F.get(F.col("outputs"), 0)["product_code"].alias("output"),
                      F.explode("inputs").alias("i"))
              .filter(F.col("i.product_code").isNotNull())
              .select("bom_id", "output", F.col("i.product_code").alias("product_code"),
                      F.col("i.quantity").alias("quantity"), F.col("i.input_uom_name").alias("uom")))
    units = products.select(F.col("code").alias("product_code"), F.col("default_uom_name").alias("_d"))
    costs = input_unit_costs(products)
    rows = (inputs.join(units, "product_code", "left").join(costs, "product_code", "left")
            .withColumn("converted", convert_uom(F.col("quantity"), F.col("uom"), F.col("_d"))))
    orphan = F.col("cost").isNull() | (F.col("cost") == 0)
    return (rows.groupBy("bom_id", "output")
            .agg(F.round(F.coalesce(F.sum(F.when(F.col("cost") > 0, F.col("converted") * F.col("cost"))),
                                    F.lit(0.0)), 2).alias("cost"),
                 F.count(F.lit(1)).alias("inputs"),
                 F.count(F.when(orphan, 1)).alias("orphans"),
                 F.array_join(F.array_sort(F.collect_list(F.when(orphan, F.col("product_code")))), ", ")
                 .alias("orphan_codes"))
            .select("bom_id", "output", "cost", "inputs", "orphans", "orphan_codes",
                    (1 - F.col("orphans") / F.col("inputs")).alias("integrity")))


def assign_category_company(products: DataFrame, mapping: DataFrame,
                            rules=DEFAULT_CATEGORY_RULES) -> DataFrame:
    """Categories missing from the category-to-company mapping, with a company from ordered rules.

    Only non-NULL categories are compared, so a NULL category in the mapping
    does not hide every new one.  No matching rule gives a NULL company.
    """
    known = mapping.filter(F.col("category_name").isNotNull()).select("category_name")
    new = (products.filter(F.col("category_name").isNotNull()).select("category_name").distinct()
           .join(known, "category_name", "left_anti"))
    company = None
    for pattern, cid in rules:
        cond = F.col("category_name").like(pattern)
        company = F.when(cond, F.lit(cid)) if company is None else company.when(cond, F.lit(cid))
    company = company.cast("long") if company is not None else F.lit(None).cast("long")
    named = None
    for cid, name in COMPANY_NAMES.items():
        cond = F.col("company_id") == cid
        named = F.when(cond, F.lit(name)) if named is None else named.when(cond, F.lit(name))
    return (new.select("category_name", company.alias("company_id"))
            .select("category_name", "company_id", named.alias("company_name")))


def latest_standard_cost(standard_costs: DataFrame) -> DataFrame:
    """The newest positive hand-kept cost per company and SKU; codes are compared in upper case."""
    return (standard_costs.filter(F.col("standard_cost") > 0)
            .groupBy("company_id", F.upper(F.trim("product_code")).alias("product_code"))
            .agg(F.max_by("standard_cost", F.struct("entered_date", "id")).alias("standard_cost")))


def product_cost_waterfall(products: DataFrame, purchase_orders: DataFrame, invoices: DataFrame,
                           boms: DataFrame, category_map: DataFrame, standard_costs: DataFrame) -> DataFrame:
    """Best available unit cost per owner company, SKU and BOM.

    The unit cost is the first positive one of BOM cost, average purchase
    cost, standard cost and stored system cost, rounded to 2; ``cost_source``
    names it.  A cost of 0 counts as missing, so the next source applies.
    Owners are the companies invoiced for the SKU, whether or not it is still
    active, else the company of its category for active SKUs.  Every input is
    a keyed aggregate joined on (company, SKU) or BOM id.
    """
    known = products.select(F.col("code").alias("product_code"), "active", "category_name", "boms")
    invoiced = (invoices.select("company_id", F.explode("lines").alias("l"))
                .select("company_id", F.col("l.product_code").alias("product_code"))
                .filter(F.col("product_code").isNotNull()).distinct())
    by_category = (known.filter("active").join(category_map.filter(F.col("company_id").isNotNull()), "category_name")
                   .select("product_code", "company_id")
                   .join(invoiced.select("product_code").distinct(), "product_code", "left_anti"))
    owners = invoiced.join(known.select("product_code"), "product_code", "left_semi").unionByName(by_category)
    bom_list = known.select("product_code", F.explode_outer("boms").alias("b")).select(
        "product_code", F.col("b.bom_id").alias("bom_id"),
        F.coalesce(F.col("b.sequence"), F.lit(10)).alias("sequence"))
    rollup = bom_cost_rollup(boms, products).select("bom_id", F.col("cost").alias("bom_cost"), "integrity")
    avg = average_purchase_cost(purchase_orders, invoices, products).select("company_id", "product_code", "avg_cost")
    system = system_product_cost(products).select("company_id", "product_code", F.col("cost").alias("system_cost"))
    rows = (owners.join(bom_list, "product_code", "left")
            .join(rollup, "bom_id", "left")
            .join(avg, ["company_id", "product_code"], "left")
            .join(latest_standard_cost(standard_costs), ["company_id", "product_code"], "left")
            .join(system, ["company_id", "product_code"], "left"))
    sources = {"bom": "bom_cost", "purchase": "avg_cost", "standard": "standard_cost", "system": "system_cost"}
    rounded = {name: F.round(F.col(column), 2) for name, column in sources.items()}
    return (rows.select("company_id", company_label(F.col("company_id")).alias("company"), "product_code",
                        "bom_id", "sequence", "bom_cost", "avg_cost", "standard_cost", "system_cost", "integrity",
                        F.coalesce(*[F.when(cost > 0, cost) for cost in rounded.values()]).alias("unit_cost"),
                        F.coalesce(*[F.when(cost > 0, F.lit(name)) for name, cost in rounded.items()])
                        .alias("cost_source"))
            .filter(F.col("unit_cost").isNotNull()).distinct())


def monthly_cogs(invoices: DataFrame, waterfall: DataFrame, year: int | None = None) -> DataFrame:
    """Cost of goods sold per company and month as debits to the COGS account.

    Invoiced customer sale quantity (shipping lines excluded, any invoice
    state) times the waterfall cost of the SKU's default BOM (lowest
    sequence, then lowest BOM id), so a SKU with several BOMs counts once.
    ``costed_qty`` is the quantity behind the debit and ``uncosted_qty`` what
    no source has a cost for; together they are all units invoiced.
    Quantities are totalled per (company, month, SKU) before the join.
    """
    lines = (invoices.filter(F.col("invoice_type") == "out")
             .select("company_id", "invoice_date", F.explode("lines").alias("l"))
             .filter((F.col("l.type") == "sale")
                     & ~F.coalesce(starts_with_ship(F.col("l.product_code")), F.lit(False))))
    if year is not None:
        lines = lines.filter(F.year("invoice_date") == year)
    qty = (lines.groupBy("company_id", F.date_format("invoice_date", "yyyy-MM").alias("period_name"),
                         F.col("l.product_code").alias("product_code"))
           .agg(F.coalesce(F.sum("l.quantity"), F.lit(0.0)).alias("qty")))
    cost = (waterfall.groupBy("company_id", "product_code")
            .agg(F.min_by("unit_cost", F.struct(F.col("sequence"), F.col("bom_id"))).alias("unit_cost")))
    has_cost = F.col("unit_cost").isNotNull()
    month = (qty.join(cost, ["company_id", "product_code"], "left").groupBy("company_id", "period_name")
             .agg(F.round(F.coalesce(F.sum(F.col("qty") * F.col("unit_cost")), F.lit(0.0)), 2).alias("debit"),
                  F.coalesce(F.sum(F.when(has_cost, F.col("qty"))), F.lit(0.0)).alias("costed_qty"),
                  F.coalesce(F.sum(F.when(~has_cost, F.col("qty"))), F.lit(0.0)).alias("uncosted_qty")))
    return month.select("company_id", company_label(F.col("company_id")).alias("company_name"), "period_name",
                        F.lit(COGS_ACCOUNT[0]).alias("account_code"), F.lit(COGS_ACCOUNT[1]).alias("account_name"),
                        "debit", F.lit(0.0).alias("credit"), (-F.col("debit")).alias("net"), "costed_qty", "uncosted_qty")


# Portfolio label of each company.
PORTFOLIOS = {1: "Home and outdoor", 2: "Home and outdoor", 3: "Home and outdoor",
              4: "Specialty", 5: "Specialty", 6: "Wholesale"}


def income_statement(journal: DataFrame, cogs: DataFrame, portfolios: dict[int, str] | None = None,
                     least_costed: float = 0.5) -> DataFrame:
    """Journal lines with booked cost of goods sold replaced by the computed one.

    ``journal`` has one entry per row with its lines nested.  Where ``cogs``
    has a company's month, lines booked to the COGS account (by code, or by
    name if the code is missing) give way to one computed line; all other
    lines stay, also with NULL account fields or amounts.  The computed line
    says in ``uncosted_qty`` how many units it leaves out for want of a cost.
    A month with costs for less than ``least_costed`` of its units keeps its
    booked lines, unless it has none.  An entry without a period belongs to
    the month of its date.  ``portfolio`` labels the company.
    """
    code, name = COGS_ACCOUNT
    period = F.coalesce("period_name", F.date_format("entry_date", "yyyy-MM"))
    lines = (journal.select("company_id", "number", period.alias("period_name"), F.explode("lines").alias("l"))
             .select("company_id", "number", "period_name", "l.account_code", "l.account_name", "l.account_type",
                     "l.debit", "l.credit", "l.description", "l.contact_name"))
    booked = F.coalesce(F.col("account_code") == code, F.col("account_name") == name, F.lit(False))
    booked_months = lines.filter(booked).select("company_id", "period_name").distinct().withColumn("is_booked", F.lit(True))
    covered = F.col("costed_qty") >= least_costed * (F.col("costed_qty") + F.col("uncosted_qty"))
    cogs = cogs.join(booked_months, ["company_id", "period_name"], "left").filter(covered | F.col("is_booked").isNull())
    months = cogs.select("company_id", "period_name", F.lit(True).alias("computed"))
    kept = (lines.join(months, ["company_id", "period_name"], "left")
            .filter(~(booked & F.coalesce("computed", F.lit(False)))).drop("computed")
            .withColumn("uncosted_qty", F.lit(None).cast("double")))
    computed = cogs.select("company_id", F.lit(None).cast("string").alias("number"), "period_name", "account_code",
                           "account_name", F.lit("Cost of Goods Sold").alias("account_type"), "debit", "credit",
                           F.lit("computed cost of goods sold").alias("description"),
                           F.lit(None).cast("string").alias("contact_name"), "uncosted_qty")
    label = None
    for company, portfolio in (PORTFOLIOS if portfolios is None else portfolios).items():
        fits = F.col("company_id") == company
        label = F.when(fits, portfolio) if label is None else label.when(fits, portfolio)
    return (kept.unionByName(computed)
            .withColumn("company_name", company_label(F.col("company_id")))
            .withColumn("portfolio", F.lit(None).cast("string") if label is None else label)
            .withColumn("net", F.coalesce("credit", F.lit(0.0)) - F.coalesce("debit", F.lit(0.0)))
            .withColumn("period_month", F.to_date("period_name", "yyyy-MM")))


def unit_costs(waterfall: DataFrame) -> DataFrame:
    """Each SKU's unit cost by company (``by_company``), and that of the lowest company id that has one (``any_company``).

    Of several BOMs the default one counts: lowest sequence, then lowest id.
    """
    return (waterfall.groupBy("product_code", "company_id")
            .agg(F.min_by("unit_cost", F.struct("sequence", "bom_id")).alias("unit_cost"))
            .groupBy("product_code")
            .agg(F.map_from_entries(F.collect_list(F.struct("company_id", "unit_cost"))).alias("by_company"),
                 F.min_by("unit_cost", "company_id").alias("any_company")))


def carrier_cost_shares(shipments: DataFrame) -> DataFrame:
    """Carrier cost per order: each finished shipment's cost is spread evenly over the orders that it holds."""
    held = (shipments.filter("state = 'done'")
            .select(F.coalesce("shipment_cost", F.lit(0.0)).alias("cost"),
                    F.array_distinct(F.filter(F.transform("moves", lambda m: m["order_id"]), lambda o: o.isNotNull())).alias("orders")))
    return (held.select(F.try_divide("cost", F.size("orders")).alias("share"), F.explode("orders").alias("order_id"))
            .groupBy("order_id").agg(F.sum("share").alias("carrier_cost")))


def order_profitability(orders: DataFrame, shipments: DataFrame, waterfall: DataFrame) -> DataFrame:
    """Margin of every firm external order: revenue less refunds, product cost and its share of carrier cost.

    Products are costed for the order's company, else for the first company
    that has a cost.  ``uncosted_qty`` is what no cost is known for, lines without a code
    included, so a good margin can be told from a missing cost.  An order
    without lines or shipments stays, with 0.
    """
    firm = orders.filter(is_firm() & is_external())
    amount = lambda l: F.coalesce(l["untaxed_amount_cpny_ccy_cache"], F.lit(0.0))
    signed = lambda l: F.when(l["line_type"] == "sale", amount(l)).when(l["line_type"] == "refund", -F.abs(amount(l))).otherwise(0.0)
    revenue = F.coalesce(F.aggregate("lines", F.lit(0.0), lambda total, l: total + signed(l)), F.lit(0.0))
    header = firm.select("order_id", "company_id", "order_date", "channel_name", revenue.alias("revenue"))
    unit_cost = F.coalesce(F.try_element_at("by_company", F.col("company_id")), "any_company")
    quantity = F.coalesce("quantity", F.lit(0.0))
    costs = (order_lines(firm, ["order_id", "company_id"])
             .filter((F.col("line_type") == "sale") & ~F.coalesce(starts_with_ship(F.col("product_code")), F.lit(False)))
             .select("order_id", "company_id", "product_code", quantity.alias("quantity"))
             .join(unit_costs(waterfall), "product_code", "left").withColumn("unit_cost", unit_cost)
             .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_cost")).alias("product_cost"),
                                      F.sum(F.when(F.col("unit_cost").isNull(), F.col("quantity"))).alias("uncosted_qty")))
    rows = header.join(costs, "order_id", "left").join(carrier_cost_shares(shipments), "order_id", "left")
    filled = rows.fillna(0.0, ["product_cost", "uncosted_qty", "carrier_cost"])
    return filled.select("order_id", "company_id", "order_date", "channel_name", "revenue", "product_cost", "uncosted_qty", "carrier_cost",
                         (F.col("revenue") - F.col("product_cost") - F.col("carrier_cost")).alias("margin"))


def inventory_valuation(snapshots: DataFrame, owners: DataFrame, waterfall: DataFrame, rollup: DataFrame, products: DataFrame,
                        demand: DataFrame, as_of="2024-06-30", idle_days: int = 180) -> DataFrame:
    """Value of the stock of each product and warehouse on the last recorded day up to ``as_of``.

    A product is costed for the company that owns it; one that nobody owns
    has at most a BOM cost.  Stock without a known cost has no value rather than
    0.  ``is_idle`` marks products that were neither sold nor used in a kit in the last ``idle_days`` days.
    """
    day = snapshots.filter(F.col("date_recorded") <= lit_date(as_of)).agg(F.max("date_recorded")).scalar()
    stock = (snapshots.filter(F.col("date_recorded") == day).groupBy(F.col("product").alias("product_code"), "warehouse_code")
             .agg(F.max("qty_on_hand").alias("on_hand")))
    made = (products.select(F.col("code").alias("product_code"), F.explode("boms").alias("b"))
            .select("product_code", F.col("b.bom_id").alias("bom_id"), F.coalesce("b.sequence", F.lit(10)).alias("sequence"))
            .join(rollup.filter("round(cost, 2) > 0"), "bom_id")
            .groupBy("product_code").agg(F.min_by(F.round("cost", 2), F.struct("sequence", "bom_id")).alias("made_cost")))
    used = (demand.filter(F.col("day") <= lit_date(as_of)).groupBy("product_code").agg(F.max("day").alias("last_used")))
    owner = F.col("owner_company_id")
    cost = F.when(owner.isNull(), F.col("made_cost")).otherwise(F.try_element_at("by_company", owner))
    rows = (stock.join(owners.select("product_code", "owner_company_id"), "product_code", "left")
            .join(unit_costs(waterfall), "product_code", "left").join(made, "product_code", "left").join(used, "product_code", "left")
            .withColumn("unit_cost", cost))
    idle = F.coalesce(F.col("last_used") < F.date_sub(lit_date(as_of), idle_days), F.lit(True))
    return rows.select(F.col("product_code").alias("product"), "warehouse_code", "on_hand", "unit_cost",
                       (F.col("on_hand") * F.col("unit_cost")).alias("value"), "last_used", idle.alias("is_idle"))
