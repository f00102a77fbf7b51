-- The label vector of the training applicants.
SELECT SK_ID_CURR, TARGET FROM application_train
