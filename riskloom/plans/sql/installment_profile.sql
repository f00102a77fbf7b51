-- Per applicant: mean, maximum and minimum of every payment column over distinct rows.
SELECT SK_ID_CURR,
       avg(NUM_INSTALMENT_VERSION)::DOUBLE AS NUM_INSTALMENT_VERSION_MEAN, max(NUM_INSTALMENT_VERSION) AS NUM_INSTALMENT_VERSION_MAX, min(NUM_INSTALMENT_VERSION) AS NUM_INSTALMENT_VERSION_MIN,
       avg(NUM_INSTALMENT_NUMBER)::DOUBLE AS NUM_INSTALMENT_NUMBER_MEAN, max(NUM_INSTALMENT_NUMBER) AS NUM_INSTALMENT_NUMBER_MAX, min(NUM_INSTALMENT_NUMBER) AS NUM_INSTALMENT_NUMBER_MIN,
       avg(DAYS_INSTALMENT)::DOUBLE AS DAYS_INSTALMENT_MEAN, max(DAYS_INSTALMENT) AS DAYS_INSTALMENT_MAX, min(DAYS_INSTALMENT) AS DAYS_INSTALMENT_MIN,
       avg(DAYS_ENTRY_PAYMENT)::DOUBLE AS DAYS_ENTRY_PAYMENT_MEAN, max(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT_MAX, min(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT_MIN,
       avg(AMT_INSTALMENT)::DOUBLE AS AMT_INSTALMENT_MEAN, max(AMT_INSTALMENT) AS AMT_INSTALMENT_MAX, min(AMT_INSTALMENT) AS AMT_INSTALMENT_MIN,
       avg(AMT_PAYMENT)::DOUBLE AS AMT_PAYMENT_MEAN, max(AMT_PAYMENT) AS AMT_PAYMENT_MAX, min(AMT_PAYMENT) AS AMT_PAYMENT_MIN
FROM (SELECT DISTINCT * FROM installments_payments) GROUP BY SK_ID_CURR
