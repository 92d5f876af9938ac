SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null')
    AND (typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT IN ('nan', '-nan')) THEN COLUMNS(*) END
FROM web_reports
