"""Declared schemas of the lake's nested documents.

Declaring the schema saves the inference pass over every file and keeps the output
schema fixed whichever optional subtrees a delivery carries.  Fields that are sometimes
a scalar and sometimes an object (``initContribPct``, ``companyStockStoplightData``) are
declared as text; the JSON reader keeps an object's raw JSON text there.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The fourteen stoplight measures of a participant document, in document order.
STOPLIGHT_FIELDS = [
    "companyStockStoplight", "diversificationStoplight", "investmentStoplight",
    "retirementIncomeStoplight", "riskStoplight", "savingsStoplight", "tdfStoplight",
    "initialCompanyStockStoplight", "initialInvestmentStoplight",
    "initialRetirementIncomeStoplight", "initialSavingsStoplight",
    "registrationInvestmentStoplight", "registrationRetirementIncomeStoplight",
    "registrationSavingsStoplight",
]

PARTICIPANT_KEY = ["userId", "planOwnerId", "recordKeeperId"]

ENROLLMENT_EVENT = T.StructType([
    T.StructField("lastServiceTierChange", T.StringType()),
    T.StructField("serviceTier", T.StringType()),
    T.StructField("enrollmentChannel", T.StringType()),
    T.StructField("enrollmentReason", T.StringType()),
])

ACCOUNT = T.StructType([
    T.StructField("investmentObjective", T.StringType()),
    T.StructField("payoutAmount", T.DoubleType()),
])

STOPLIGHT_DATA = T.StructType(
    [T.StructField(f, T.StringType()) for f in STOPLIGHT_FIELDS]
    + [
        T.StructField("lastUpdated", T.StringType()),
        T.StructField("stoplightLastUpdated", T.StringType()),
        T.StructField("outsideAccountHoldings", T.ArrayType(T.StructType([T.StructField("assetId", T.StringType())]))),
        T.StructField("companyStockStoplightData", T.StringType()),
    ]
)

PARTICIPANT_DOCUMENT = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("recordKeeperId", T.StringType()),
    T.StructField("planOwnerId", T.StringType()),
    T.StructField("serviceTier", T.StringType()),
    T.StructField("userStatus", T.StringType()),
    T.StructField("programNumber", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("retirementAge", T.LongType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("initSalary", T.DoubleType()),
    T.StructField("savings", T.DoubleType()),
    T.StructField("increasedSavings", T.BooleanType()),
    T.StructField("currentRiskValue", T.DoubleType()),
    T.StructField("currentExpectedReturn", T.DoubleType()),
    T.StructField("marketSigma", T.DoubleType()),
    T.StructField("totalLcfAllocationPct", T.DoubleType()),
    T.StructField("lastRkClickThroughDate", T.StringType()),
    T.StructField("lastUpdated", T.StringType()),
    T.StructField("initContribPct", T.StringType()),
    T.StructField("personalizationData", T.ArrayType(T.StringType())),
    T.StructField("stoplightData", STOPLIGHT_DATA),
    T.StructField("enrollmentData", T.StructType([T.StructField("enrollmentEvents", T.ArrayType(ENROLLMENT_EVENT))])),
    T.StructField("accounts", T.MapType(T.StringType(), ACCOUNT)),
])

#: A delivered participant row: the document plus the delivery day of its folder.
PARTICIPANT_ROW = T.StructType(PARTICIPANT_DOCUMENT.fields + [T.StructField("datenum", T.StringType())])

MANIFEST = T.StructType([
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("files", T.ArrayType(T.StringType())),
        T.StructField("incremental", T.BooleanType()),
    ]))),
])
