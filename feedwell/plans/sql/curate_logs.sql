SELECT _id, log, '1.5.4' AS version FROM logs_raw
