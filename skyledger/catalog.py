"""Schedule catalog: table names, key sets, measure lists and keep-lists.

Filing schedules are stored one table per schedule under a root folder, named
``sched_<schedule>``; the market tables are ``daily_bars``, ``tickers`` and
``aircraft_types``.  Everything here is data, so jobs can be pointed at other
schedules or carriers by passing different lists.
"""

from __future__ import annotations

# Carrier-quarter keys used for joins and most rollups.
K3 = ("UNIQUE_CARRIER", "YEAR", "QUARTER")
# Carrier id, code and name plus the period: the grain of several rollups.
K5 = ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "YEAR", "QUARTER")

# Logical schedule name -> stored table name.
SCHEDULES = {
    "b1": "sched_b1",
    "p1_2": "sched_p1_2",
    "p6": "sched_p6",
    "p7": "sched_p7",
    "p12a": "sched_p12a",
    "p1a": "sched_p1a",
    "p10": "sched_p10",
    "t1": "sched_t1",
    "t2": "sched_t2",
}
SCHEDULE_TABLES = tuple(SCHEDULES.values())

# The 14 listed carriers by code, as used by the panel and extract jobs.
LISTED_CARRIERS = ("AA", "UA", "DL", "WN", "B6", "AS", "NK", "F9", "G4", "HA", "OO", "8C", "SY", "YV")

# Measures of each schedule that feed the panel, in output order.
MEASURES = {
    "b1": ["CASH", "SHORT_TERM_INV", "ACCTS_RECEIVABLE", "CURR_ASSETS", "FLIGHT_EQUIP",
           "PROP_EQUIP_NET", "ASSETS", "ACCTS_PAY_TRADE", "CURR_LIABILITIES", "LONG_TERM_DEBT",
           "SH_HLD_EQUITY"],
    "p1_2": ["TRANS_REV_PAX", "PROP_BAG", "RES_CANCEL_FEES", "OP_REVENUES", "FLYING_OPS",
             "MAINTENANCE", "PAX_SERVICE", "OP_EXPENSES", "OP_PROFIT_LOSS", "NET_INCOME"],
    "p6": ["SALARIES_FLIGHT", "SALARIES_MAINT", "SALARIES_TRAFFIC", "SALARIES",
           "BENEFITS_PERSONNEL", "BENEFITS_PENSIONS", "BENEFITS", "SALARIES_BENEFITS",
           "AIRCRAFT_FUEL", "MAINT_MATERIAL", "LANDING_FEES", "RENTALS", "INSURANCE",
           "DEPRECIATION", "AMORTIZATION", "OP_EXPENSE"],
    "p7": ["AIR_OP_EXPENSE", "FL_ATT_EXPENSE", "FOOD_EXPENSE", "PAX_SVC_EXPENSE",
           "LINE_SVC_EXPENSE", "LANDING_FEES", "AIR_SVC_EXPENSE", "TRAFFIC_EXP_PAX",
           "RES_EXP_PAX", "AD_EXP_PAX", "ADMIN_EXPENSE", "DEPR_EXP_MAINT", "MAINT_PROP_EQUIP",
           "TOTAL_OP_EXPENSE"],
    "p12a": ["TDOMT_GALLONS", "TINT_GALLONS", "TOTAL_GALLONS", "TDOMT_COST", "TINT_COST",
             "TOTAL_COST", "SDOMT_GALLONS", "SINT_GALLONS", "TS_GALLONS", "SDOMT_COST",
             "SINT_COST", "TS_COST"],
    "p1a": ["EMPFULL", "EMPPART", "EMPTOTAL", "EMPFTE"],
    "t1": ["REV_PAX_ENP_110", "REV_PAX_MILES_140", "AVL_SEAT_MILES_320",
           "REV_ACRFT_MILES_FLOWN_410", "REV_ACRFT_DEP_PERF_510", "REV_ACRFT_HRS_AIRBORNE_610",
           "ACRFT_HRS_RAMPTORAMP_630"],
    "t2": ["AVL_SEAT_MILES_320", "REV_PAX_MILES_140", "REV_ACRFT_HRS_AIRBORNE_610",
           "ACRFT_HRS_RAMPTORAMP_630", "AIR_DAYS_EQUIP_810", "AIRCRAFT_FUELS_921"],
}

# Fuel measures summed into the quarterly fuel rollup (the scheduled-service
# columns are carried by the extract but not summed).
FUEL_TOTALS = MEASURES["p12a"][:6]

# Ordered keep-lists: identifiers followed by measures.
KEEP_LISTS = {
    "b1": list(K5) + MEASURES["b1"],
    "p1_2": list(K5) + MEASURES["p1_2"],
    "p6": list(K5) + MEASURES["p6"],
    "p7": list(K5) + MEASURES["p7"],
    "p12a": ["AIRLINE_ID", "UNIQUE_CARRIER", "CARRIER_NAME", "YEAR", "QUARTER", "MONTH"]
            + MEASURES["p12a"],
    "p1a": ["AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "YEAR", "MONTH"]
           + MEASURES["p1a"],
    "t1": ["AIRLINE_ID", "YEAR", "QUARTER", "MONTH", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME"]
          + MEASURES["t1"],
    "t2": ["AIRLINE_ID", "YEAR", "QUARTER", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME"]
          + MEASURES["t2"],
}

# Inputs the panel job needs, checked before any work starts.
PANEL_INPUTS = ("sched_b1", "sched_p1_2", "sched_p6", "sched_p7", "sched_p12a", "sched_p1a",
                "sched_t1", "sched_t2", "daily_bars", "tickers")

# Columns that hold category codes, wherever a schedule has them.
CODE_COLUMNS = ("REGION", "CARRIER_REGION", "ENTITY", "SERVICE_CLASS", "CARRIER_GROUP",
                "CARRIER_GROUP_NEW", "AIRCRAFT_GROUP", "AIRCRAFT_CONFIG")

# Labor categories of the employees-by-category schedule (the total is not a role).
ROLES = ("EMP_MANAGEMENT", "EMP_PILOTS", "EMP_OTHER_FLIGHT", "EMP_PAX_SERVICE",
         "EMP_MAINTENANCE", "EMP_HANDLING", "EMP_OTHER")

# Stored column layout of each schedule table, in file order.
STORED_COLUMNS = {
    "sched_b1": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER_GROUP", "REGION", "YEAR", "QUARTER",
                 "CASH", "SHORT_TERM_INV", "ACCTS_RECEIVABLE", "CURR_ASSETS", "FLIGHT_EQUIP", "PROP_EQUIP_NET",
                 "ASSETS", "ACCTS_PAY_TRADE", "CURR_LIABILITIES", "LONG_TERM_DEBT", "SH_HLD_EQUITY", "NOTES_PAY"),
    "sched_p1_2": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER_GROUP", "REGION", "YEAR",
                   "QUARTER", "TRANS_REV_PAX", "PROP_BAG", "RES_CANCEL_FEES", "OP_REVENUES", "FLYING_OPS",
                   "MAINTENANCE", "PAX_SERVICE", "OP_EXPENSES", "OP_PROFIT_LOSS", "NET_INCOME", "MISC_REV"),
    "sched_p6": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER_GROUP", "CARRIER_GROUP_NEW",
                 "REGION", "YEAR", "QUARTER", "SALARIES_FLIGHT", "SALARIES_MAINT", "SALARIES_TRAFFIC", "SALARIES",
                 "BENEFITS_PERSONNEL", "BENEFITS_PENSIONS", "BENEFITS", "SALARIES_BENEFITS", "AIRCRAFT_FUEL",
                 "MAINT_MATERIAL", "LANDING_FEES", "RENTALS", "INSURANCE", "DEPRECIATION", "AMORTIZATION",
                 "OP_EXPENSE", "TRANS_EXPENSES"),
    "sched_p7": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER_GROUP", "CARRIER_GROUP_NEW",
                 "REGION", "YEAR", "QUARTER", "AIR_OP_EXPENSE", "FL_ATT_EXPENSE", "FOOD_EXPENSE", "PAX_SVC_EXPENSE",
                 "LINE_SVC_EXPENSE", "LANDING_FEES", "AIR_SVC_EXPENSE", "TRAFFIC_EXP_PAX", "RES_EXP_PAX",
                 "AD_EXP_PAX", "ADMIN_EXPENSE", "DEPR_EXP_MAINT", "MAINT_PROP_EQUIP", "TOTAL_OP_EXPENSE",
                 "TRANSPORT_EXPENSE"),
    "sched_p12a": ("AIRLINE_ID", "UNIQUE_CARRIER", "CARRIER", "CARRIER_NAME", "CARRIER_GROUP_NEW", "YEAR", "QUARTER",
                   "MONTH", "TDOMT_GALLONS", "TINT_GALLONS", "TOTAL_GALLONS", "TDOMT_COST", "TINT_COST",
                   "TOTAL_COST", "SDOMT_GALLONS", "SINT_GALLONS", "TS_GALLONS", "SDOMT_COST", "SINT_COST",
                   "TS_COST"),
    "sched_p1a": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER_GROUP", "YEAR", "MONTH", "EMPFULL",
                  "EMPPART", "EMPTOTAL", "EMPFTE"),
    "sched_p10": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "ENTITY", "YEAR", "EMP_MANAGEMENT",
                  "EMP_PILOTS", "EMP_OTHER_FLIGHT", "EMP_PAX_SERVICE", "EMP_MAINTENANCE", "EMP_HANDLING",
                  "EMP_OTHER", "EMP_TOTAL"),
    "sched_t1": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "REGION", "CARRIER_GROUP",
                 "CARRIER_GROUP_NEW", "SERVICE_CLASS", "YEAR", "QUARTER", "MONTH", "REV_PAX_ENP_110",
                 "REV_PAX_MILES_140", "AVL_SEAT_MILES_320", "REV_ACRFT_MILES_FLOWN_410", "REV_ACRFT_DEP_PERF_510",
                 "REV_ACRFT_HRS_AIRBORNE_610", "ACRFT_HRS_RAMPTORAMP_630"),
    "sched_t2": ("AIRLINE_ID", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER", "CARRIER_NAME", "CARRIER_REGION",
                 "UNIQUE_CARRIER_ENTITY", "CARRIER_GROUP", "CARRIER_GROUP_NEW", "AIRCRAFT_GROUP", "AIRCRAFT_TYPE",
                 "AIRCRAFT_CONFIG", "SERVICE_CLASS", "YEAR", "QUARTER", "AVL_SEAT_MILES_320", "REV_PAX_MILES_140",
                 "REV_ACRFT_HRS_AIRBORNE_610", "ACRFT_HRS_RAMPTORAMP_630", "AIR_DAYS_EQUIP_810",
                 "AIRCRAFT_FUELS_921", "REV_PAX_ENP_110", "REV_TON_MILES_240", "AVL_TON_MILES_280",
                 "REV_ACRFT_MILES_FLOWN_410", "REV_ACRFT_DEP_PERF_510", "ACRFT_DEP_SCHED_520"),
}

# Text columns of the stored schedules; every other stored column is numeric.
TEXT_COLUMNS = frozenset({"UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "REGION", "CARRIER", "CARRIER_NAME",
                          "CARRIER_REGION", "UNIQUE_CARRIER_ENTITY", "ENTITY", "SERVICE_CLASS"})
