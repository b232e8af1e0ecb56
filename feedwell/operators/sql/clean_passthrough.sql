SELECT _id, log FROM logs_raw
