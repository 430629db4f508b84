SELECT run_id, position, file_url, failure AS reason FROM fetches WHERE failure IS NOT NULL
