-- Rule and value filling each target column, first match wins.
SELECT table_name, column_name, ordinal,
  CASE
    WHEN (table_name = 'loccvg' AND column_name = 'LOCCVGID') OR (table_name = 'eqdet' AND column_name = 'EQDETID') THEN 'generated'
    WHEN (table_name = 'loccvg' AND column_name IN ('LOCID', 'VALUEAMT', 'LOSSTYPE', 'LABELID', 'COVGMODE'))
      OR (table_name = 'eqdet' AND column_name = 'LOCID') THEN 'mapped'
    WHEN is_foreign_key THEN 'skipped'
    WHEN table_name = 'eqdet' AND column_name IN ('MMI_VERSION', 'RMSCLASS', 'ISOCLASS', 'ATCCLASS', 'FIRECLASS', 'USERCLASS',
                                                  'ATCOCC', 'SICOCC', 'ISOOCC', 'IBCOCC', 'USEROCC') THEN 'blank'
    WHEN (table_name = 'loccvg' AND column_name IN ('ISVALID', 'PERIL', 'BIPOI', 'LIMITCUR', 'DEDUCTCUR', 'VALUECUR', 'NONRANKINGDEDUCTCUR'))
      OR (table_name = 'eqdet' AND column_name IN ('PCNTCOMPLT', 'ISVALID', 'DI', 'STARTDATE', 'YEARUPGRAD', 'YEARSPNKLR', 'COMPDATE',
          'NONRANKINGSITEDEDCUR', 'NONRANKINGCOMBINEDDEDCUR', 'SITEDEDCUR', 'COMBINEDLIMCUR', 'COMBINEDDEDCUR', 'SITELIMCUR')) THEN 'default'
    ELSE 'zero'
  END AS Rule,
  CASE
    WHEN (table_name = 'loccvg' AND column_name = 'LOCCVGID') OR (table_name = 'eqdet' AND column_name = 'EQDETID') THEN NULL
    WHEN column_name = 'LOCID' THEN 'LOCNUM'
    WHEN table_name = 'loccvg' AND column_name = 'VALUEAMT' THEN 'Value'
    WHEN table_name = 'loccvg' AND column_name = 'LOSSTYPE' THEN 'losstype'
    WHEN table_name = 'loccvg' AND column_name = 'LABELID' THEN 'labelid'
    WHEN table_name = 'loccvg' AND column_name = 'COVGMODE' THEN 'COVGMODE'
    WHEN is_foreign_key THEN NULL
    WHEN table_name = 'eqdet' AND column_name IN ('MMI_VERSION', 'RMSCLASS', 'ISOCLASS', 'ATCCLASS', 'FIRECLASS', 'USERCLASS',
                                                  'ATCOCC', 'SICOCC', 'ISOOCC', 'IBCOCC', 'USEROCC') THEN ' '
    WHEN table_name = 'loccvg' AND column_name IN ('ISVALID', 'PERIL') THEN '1'
    WHEN table_name = 'loccvg' AND column_name = 'BIPOI' THEN '12'
    WHEN table_name = 'loccvg' AND column_name IN ('LIMITCUR', 'DEDUCTCUR', 'VALUECUR', 'NONRANKINGDEDUCTCUR') THEN 'USD'
    WHEN table_name = 'eqdet' AND column_name = 'PCNTCOMPLT' THEN '100'
    WHEN table_name = 'eqdet' AND column_name = 'ISVALID' THEN '1'
    WHEN table_name = 'eqdet' AND column_name = 'DI' THEN '-1'
    WHEN table_name = 'eqdet' AND column_name IN ('STARTDATE', 'YEARUPGRAD', 'YEARSPNKLR', 'COMPDATE') THEN '9999-12-31 00:00:00'
    WHEN table_name = 'eqdet' AND column_name IN ('NONRANKINGSITEDEDCUR', 'NONRANKINGCOMBINEDDEDCUR', 'SITEDEDCUR',
                                                  'COMBINEDLIMCUR', 'COMBINEDDEDCUR', 'SITELIMCUR') THEN 'USD'
    ELSE '0'
  END AS Value
FROM load_columns
