-- loan_quarantine: expected rows, stated in DuckDB SQL over the feed tables.
SELECT * FROM (
  SELECT input_file, date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate,
         list_filter([CASE WHEN NOT coalesce(regexp_full_match(trim(customerId), '[Cc][Uu][Ss][0-9]{11}'), false) THEN 'bad_id' END, CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN NOT coalesce(regexp_full_match(paymentPeriod, '[0-9]*[1-9][0-9]*'), false) THEN 'bad_term' END, CASE WHEN NOT coalesce(regexp_full_match(loanAmount, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(loanAmount AS DOUBLE) > 0, false) THEN 'bad_amount' END, CASE WHEN NOT coalesce(currencyType IN ('USD', 'EUR', 'GBP'), false) THEN 'bad_currency' END, CASE WHEN NOT coalesce(evaluationChannel IN ('ONLINE', 'BRANCH', 'AGENT', 'MOBILE'), false) THEN 'bad_channel' END, CASE WHEN NOT coalesce(regexp_full_match(interest_rate, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(interest_rate AS DOUBLE) BETWEEN 0 AND 100, false) THEN 'bad_rate' END], lambda x: x IS NOT NULL) AS reasons
  FROM loan_feed) WHERE len(reasons) > 0
