-- Counter-ledger USD lines priced in local currency.
WITH p AS /*include:_priced*/
SELECT chra_mvnr, chra_pos, chra_chco, bucket, line_usd, prepaid_usd, counter_usd, line_local, prepaid_local, counter_local FROM p
