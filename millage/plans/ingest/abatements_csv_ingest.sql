SELECT
    file_name,
    line_no,
    regexp_replace(record['parid'], '\.0+$', '') AS parid,
    record['taxyr'] AS taxyr,
    record['period'] AS period,
    record['appliedabt']::DECIMAL(18, 2) AS appliedabt,
    record['abatement_code'] AS abatement_code,
    record['case_id']::BIGINT AS case_id
FROM {{checked_lines}}
WHERE dataset = 'abatements' AND outcome = 'loaded'
