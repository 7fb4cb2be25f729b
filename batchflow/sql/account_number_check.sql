-- Policy versions with a missing or malformed account number.
SELECT pol_nbr, pol_ver, src_batch_id, cust_acct_nbr,
  CASE WHEN trim(cust_acct_nbr, ' ') IS NULL OR trim(cust_acct_nbr, ' ') = '' THEN 'missing' ELSE 'malformed' END AS problem
FROM pol_stg WHERE cust_acct_nbr IS NULL OR trim(cust_acct_nbr, ' ') = '' OR NOT regexp_full_match(trim(cust_acct_nbr, ' '), 'AC[0-9]{10}')
