"""Declared schemas of the credit tables.

Reading with a declared schema keeps types stable whatever the files hold,
avoids a schema-inference pass over the data and lets Spark prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType()}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_APPLICATION_COLUMNS = (
    "SK_ID_CURR long, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
    "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN long, AMT_INCOME_TOTAL double, "
    "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, DAYS_BIRTH long, DAYS_EMPLOYED long, OWN_CAR_AGE double, "
    "OCCUPATION_TYPE string, ORGANIZATION_TYPE string, WEEKDAY_APPR_PROCESS_START string, "
    "HOUR_APPR_PROCESS_START long, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
    "APARTMENTS_AVG double, COMMONAREA_AVG double, NONLIVINGAREA_MODE double, "
    "FLAG_DOCUMENT_3 long, AMT_REQ_CREDIT_BUREAU_YEAR double")

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(_APPLICATION_COLUMNS),
    "application_test": _schema(_APPLICATION_COLUMNS.replace("TARGET int, ", "")),
    "bureau": _schema(
        "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT long, CREDIT_DAY_OVERDUE long, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG long, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE long, "
        "AMT_ANNUITY double"),
    "bureau_balance": _schema("SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string"),
    "previous_application": _schema(
        "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
        "AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, "
        "HOUR_APPR_PROCESS_START long, FLAG_LAST_APPL_PER_CONTRACT string, "
        "RATE_DOWN_PAYMENT double, RATE_INTEREST_PRIMARY double, NAME_CASH_LOAN_PURPOSE string, "
        "NAME_CONTRACT_STATUS string, DAYS_DECISION long, CODE_REJECT_REASON string, "
        "NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, CHANNEL_TYPE string, "
        "SELLERPLACE_AREA long, NAME_YIELD_GROUP string, PRODUCT_COMBINATION string, "
        "CNT_PAYMENT double, DAYS_FIRST_DUE double, DAYS_LAST_DUE double, "
        "NFLAG_INSURED_ON_APPROVAL double"),
    "pos_cash_balance": _schema(
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long"),
    "credit_card_balance": _schema(
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL long, AMT_DRAWINGS_ATM_CURRENT double, "
        "AMT_DRAWINGS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
        "AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double, "
        "CNT_DRAWINGS_CURRENT long, CNT_INSTALMENT_MATURE_CUM double, "
        "NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long"),
    "installments_payments": _schema(
        "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"),
    "prediction_lines": _schema("file_name string, line_no long, line string"),
}

CREDIT_TABLES = ("application_train", "application_test", "bureau", "bureau_balance",
                 "previous_application", "pos_cash_balance", "credit_card_balance",
                 "installments_payments")

HISTORY_TABLES = ("bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "credit_card_balance", "installments_payments")

# Key columns that identify an applicant, a bureau loan and an earlier application.
APPLICANT_KEY = "SK_ID_CURR"
LOAN_KEY = "SK_ID_BUREAU"
PREVIOUS_KEY = "SK_ID_PREV"

# What the tables promise about repeated rows. Rows of these tables never
# repeat:
UNIQUE_ROW_TABLES = ("application_train", "application_test", "previous_application",
                     "credit_card_balance")
# Rows equal in these columns are copies of one row:
COPY_KEYS = {
    "bureau": ("SK_ID_BUREAU",),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "pos_cash_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "credit_card_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
}
