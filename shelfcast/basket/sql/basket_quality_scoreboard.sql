-- uses: basket_quality_report
SELECT count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'FAIL') AS failed,
       passed + failed AS total_checks
FROM basket_quality_report
