WITH wide AS (
WITH d AS (
  SELECT *, CASE WHEN regexp_matches(file_name, '^.+\.[^.]*$') THEN regexp_extract(file_name, '^(.+)\.[^.]*$', 1)
                 ELSE file_name END AS symbol
  FROM fundamental_docs
), latest AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, download_id DESC) = 1
), parsed AS (
  SELECT *, regexp_matches(body, '^\s*$') AS blank,
         coalesce(json_valid(body) AND left(ltrim(body, E' \t\n\r'), 1) = '{', false) AS parsed
  FROM latest
),
sections AS (
  SELECT p.symbol, s.statement, s.period_type,
         json_extract(p.body, '$.Financials.' || s.statement || '.' || s.period_type) AS sec
  FROM parsed p, (VALUES ('Balance_Sheet', 'quarterly'), ('Balance_Sheet', 'yearly'),
                         ('Cash_Flow', 'quarterly'), ('Cash_Flow', 'yearly'),
                         ('Income_Statement', 'quarterly'), ('Income_Statement', 'yearly')) s(statement, period_type)
  WHERE p.parsed
), records AS (
  SELECT symbol, statement, period_type, k AS period_key, json_extract(sec, '$."' || k || '"') AS rec
  FROM (SELECT *, unnest(json_keys(sec)) AS k FROM sections WHERE json_type(sec) = 'OBJECT')
),
esections AS (
  SELECT p.symbol, s.period_type, json_extract(p.body, '$.Earnings.' || s.sec) AS sec
  FROM parsed p, (VALUES ('History', 'quarterly'), ('Annual', 'yearly')) s(sec, period_type)
  WHERE p.parsed
), erecords AS (
  SELECT symbol, period_type, k AS period_key, json_extract(sec, '$."' || k || '"') AS rec
  FROM (SELECT *, unnest(json_keys(sec)) AS k FROM esections WHERE json_type(sec) = 'OBJECT')
),
bs AS (SELECT symbol, period_type, json_extract_string(rec, '$.date') AS dt, json_extract_string(rec, '$.filing_date') AS ft,
              json_extract_string(rec, '$.currency_symbol') AS cur, rec FROM records WHERE statement = 'Balance_Sheet'),
cf AS (SELECT symbol, period_type, json_extract_string(rec, '$.date') AS dt, json_extract_string(rec, '$.filing_date') AS ft,
              json_extract_string(rec, '$.currency_symbol') AS cur, json_extract_string(rec, '$.netIncome') AS ni, rec
       FROM records WHERE statement = 'Cash_Flow'),
inc AS (SELECT symbol, period_type, json_extract_string(rec, '$.date') AS dt, json_extract_string(rec, '$.filing_date') AS ft,
               json_extract_string(rec, '$.currency_symbol') AS cur, json_extract_string(rec, '$.netIncome') AS ni
        FROM records WHERE statement = 'Income_Statement'),
m AS (
  SELECT bs.symbol, bs.period_type, bs.dt, bs.ft, bs.cur, bs.rec AS brec, cf.rec AS crec
  FROM bs JOIN cf ON bs.symbol = cf.symbol AND bs.period_type = cf.period_type AND bs.dt IS NOT DISTINCT FROM cf.dt
                 AND bs.ft IS NOT DISTINCT FROM cf.ft AND bs.cur IS NOT DISTINCT FROM cf.cur
          JOIN inc ON inc.symbol = bs.symbol AND inc.period_type = bs.period_type AND inc.dt IS NOT DISTINCT FROM bs.dt
                 AND inc.ft IS NOT DISTINCT FROM bs.ft AND inc.cur IS NOT DISTINCT FROM bs.cur
                 AND inc.ni IS NOT DISTINCT FROM cf.ni
),
em AS (
  SELECT m.*, e.rec AS erec FROM m JOIN erecords e
    ON e.symbol = m.symbol AND e.period_type = m.period_type AND json_extract_string(e.rec, '$.date') IS NOT DISTINCT FROM m.dt
),
fy AS (
  SELECT symbol, list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'], json_extract_string(body, '$.General.FiscalYearEnd')) AS f
  FROM parsed WHERE parsed
),
pv AS (
  SELECT symbol, CASE WHEN regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN try_strptime(trade_date, '%Y-%m-%d')::DATE END AS date,
         adjusted_close, fetched_at
  FROM eod_prices
), daily AS (
  SELECT symbol, date, max(adjusted_close) AS adjusted_close FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY symbol, date) AS newest FROM pv WHERE date IS NOT NULL)
  WHERE fetched_at = newest GROUP BY symbol, date
),
good AS (
  SELECT symbol FROM parsed
  WHERE parsed AND NOT blank AND coalesce(json_type(body, '$.Financials.Balance_Sheet.quarterly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Balance_Sheet.quarterly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Balance_Sheet.yearly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Balance_Sheet.yearly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Cash_Flow.quarterly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Cash_Flow.quarterly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Cash_Flow.yearly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Cash_Flow.yearly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Income_Statement.quarterly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Income_Statement.quarterly')) > 0, false) AND coalesce(json_type(body, '$.Financials.Income_Statement.yearly') = 'OBJECT' AND len(json_keys(body, '$.Financials.Income_Statement.yearly')) > 0, false) AND coalesce(json_type(body, '$.Earnings.History') = 'OBJECT' AND len(json_keys(body, '$.Earnings.History')) > 0, false) AND coalesce(json_type(body, '$.Earnings.Annual') = 'OBJECT' AND len(json_keys(body, '$.Earnings.Annual')) > 0, false)
    AND list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'], json_extract_string(body, '$.General.FiscalYearEnd')) > 0
    AND symbol IN (SELECT symbol FROM daily)
), typed AS (
  SELECT em.symbol, em.period_type, CASE WHEN regexp_matches(em.dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(em.dt, '%Y-%m-%d')::DATE END AS date, CASE WHEN regexp_matches(em.ft, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(em.ft, '%Y-%m-%d')::DATE END AS filing_date, em.cur AS currency_symbol,
         CASE WHEN em.period_type = 'yearly' THEN 'Yearly' ELSE
           CASE ((month(CASE WHEN regexp_matches(em.dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(em.dt, '%Y-%m-%d')::DATE END) - fy.f) % 12 + 12) % 12
                WHEN 0 THEN 'Q4' WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' END END AS Fiscal_Quarter,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.commonStockSharesOutstanding') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.commonStockSharesOutstanding') AS DOUBLE) END AS commonStockSharesOutstanding,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.commonStockTotalEquity') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.commonStockTotalEquity') AS DOUBLE) END AS commonStockTotalEquity,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.totalStockholderEquity') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.totalStockholderEquity') AS DOUBLE) END AS totalStockholderEquity,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.longTermDebtTotal') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.longTermDebtTotal') AS DOUBLE) END AS longTermDebtTotal,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.shortLongTermDebtTotal') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.shortLongTermDebtTotal') AS DOUBLE) END AS shortLongTermDebtTotal,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.totalCurrentAssets') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.totalCurrentAssets') AS DOUBLE) END AS totalCurrentAssets,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(brec, '$.totalCurrentLiabilities') AS DOUBLE)) THEN TRY_CAST(json_extract_string(brec, '$.totalCurrentLiabilities') AS DOUBLE) END AS totalCurrentLiabilities,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(crec, '$.netIncome') AS DOUBLE)) THEN TRY_CAST(json_extract_string(crec, '$.netIncome') AS DOUBLE) END AS netIncome,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(crec, '$.dividendsPaid') AS DOUBLE)) THEN TRY_CAST(json_extract_string(crec, '$.dividendsPaid') AS DOUBLE) END AS dividendsPaid,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.epsActual') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.epsActual') AS DOUBLE) END AS EPS,
         CASE WHEN em.period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.epsEstimate') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.epsEstimate') AS DOUBLE) END END AS epsEstimate,
         CASE WHEN em.period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.epsDifference') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.epsDifference') AS DOUBLE) END END AS epsDifference,
         CASE WHEN em.period_type = 'quarterly' THEN CASE WHEN isfinite(TRY_CAST(json_extract_string(erec, '$.surprisePercent') AS DOUBLE)) THEN TRY_CAST(json_extract_string(erec, '$.surprisePercent') AS DOUBLE) END END AS surprisePercent
  FROM em JOIN fy ON fy.symbol = em.symbol
), pdates AS (
  SELECT DISTINCT symbol, date FROM typed WHERE date IS NOT NULL
), looked AS (
  SELECT p.symbol, p.date, d.date AS found, d.adjusted_close
  FROM pdates p ASOF LEFT JOIN daily d ON d.symbol = p.symbol AND p.date >= d.date
), priced AS (
  SELECT t.*, CASE WHEN l.date - l.found <= 10 THEN l.adjusted_close END AS Price
  FROM typed t LEFT JOIN looked l ON l.symbol = t.symbol AND l.date = t.date
), ratios AS (
  SELECT *,
         Price * commonStockSharesOutstanding AS marketCapitalization,
         CASE WHEN (commonStockTotalEquity) IS NULL THEN NULL WHEN (commonStockTotalEquity) = 0 THEN 0.0 ELSE (netIncome) / (commonStockTotalEquity) END AS ROE,
         CASE WHEN (EPS) IS NULL THEN NULL WHEN (EPS) = 0 THEN 0.0 ELSE (Price) / (EPS) END AS PE,
         CASE WHEN (commonStockSharesOutstanding) IS NULL THEN NULL WHEN (commonStockSharesOutstanding) = 0 THEN 0.0 ELSE (dividendsPaid) / (commonStockSharesOutstanding) END AS dividends,
         CASE WHEN (Price) IS NULL THEN NULL WHEN (Price) = 0 THEN 0.0 ELSE (dividendsPaid) / (Price) END AS dividendYield,
         CASE WHEN (totalStockholderEquity) IS NULL THEN NULL WHEN (totalStockholderEquity) = 0 THEN 0.0 ELSE (longTermDebtTotal + shortLongTermDebtTotal) / (totalStockholderEquity) END AS DE,
         CASE WHEN (totalCurrentLiabilities) IS NULL THEN NULL WHEN (totalCurrentLiabilities) = 0 THEN 0.0 ELSE (totalCurrentAssets) / (totalCurrentLiabilities) END AS currentRatio,
         CASE WHEN (commonStockSharesOutstanding) IS NULL THEN NULL WHEN (commonStockSharesOutstanding) = 0 THEN 0.0 ELSE (totalStockholderEquity) / (commonStockSharesOutstanding) END AS BVPS,
         CASE WHEN (CASE WHEN (commonStockSharesOutstanding) IS NULL THEN NULL WHEN (commonStockSharesOutstanding) = 0 THEN 0.0 ELSE (totalStockholderEquity) / (commonStockSharesOutstanding) END) IS NULL THEN NULL WHEN (CASE WHEN (commonStockSharesOutstanding) IS NULL THEN NULL WHEN (commonStockSharesOutstanding) = 0 THEN 0.0 ELSE (totalStockholderEquity) / (commonStockSharesOutstanding) END) = 0 THEN 0.0 ELSE (Price) / (CASE WHEN (commonStockSharesOutstanding) IS NULL THEN NULL WHEN (commonStockSharesOutstanding) = 0 THEN 0.0 ELSE (totalStockholderEquity) / (commonStockSharesOutstanding) END) END AS PB
  FROM priced
), filled AS (
  SELECT *, last_value(EPS IGNORE NULLS) OVER w_run AS F
  FROM ratios
  WINDOW w_run AS (PARTITION BY symbol, period_type ORDER BY date DESC NULLS LAST, filing_date DESC NULLS LAST,
                   EPS DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), older AS (
  SELECT *, CASE WHEN period_type = 'quarterly' THEN lead(F, 4) OVER w ELSE lead(F, 1) OVER w END AS F_old
  FROM filled
  WINDOW w AS (PARTITION BY symbol, period_type ORDER BY date DESC NULLS LAST, filing_date DESC NULLS LAST,
               EPS DESC NULLS LAST)
), grown AS (
  SELECT *, CASE WHEN F_old <> 0 THEN F / F_old - 1 END AS EPS_growth FROM older
), final AS (
  SELECT symbol, period_type, date, filing_date, currency_symbol, Fiscal_Quarter,
         CASE WHEN isfinite(commonStockSharesOutstanding) THEN commonStockSharesOutstanding END AS commonStockSharesOutstanding, CASE WHEN isfinite(commonStockTotalEquity) THEN commonStockTotalEquity END AS commonStockTotalEquity, CASE WHEN isfinite(totalStockholderEquity) THEN totalStockholderEquity END AS totalStockholderEquity, CASE WHEN isfinite(longTermDebtTotal) THEN longTermDebtTotal END AS longTermDebtTotal, CASE WHEN isfinite(shortLongTermDebtTotal) THEN shortLongTermDebtTotal END AS shortLongTermDebtTotal, CASE WHEN isfinite(totalCurrentAssets) THEN totalCurrentAssets END AS totalCurrentAssets, CASE WHEN isfinite(totalCurrentLiabilities) THEN totalCurrentLiabilities END AS totalCurrentLiabilities, CASE WHEN isfinite(netIncome) THEN netIncome END AS netIncome, CASE WHEN isfinite(dividendsPaid) THEN dividendsPaid END AS dividendsPaid, CASE WHEN isfinite(EPS) THEN EPS END AS EPS, CASE WHEN isfinite(epsEstimate) THEN epsEstimate END AS epsEstimate, CASE WHEN isfinite(epsDifference) THEN epsDifference END AS epsDifference, CASE WHEN isfinite(surprisePercent) THEN surprisePercent END AS surprisePercent, CASE WHEN isfinite(Price) THEN Price END AS Price, CASE WHEN isfinite(marketCapitalization) THEN marketCapitalization END AS marketCapitalization, CASE WHEN isfinite(ROE) THEN ROE END AS ROE, CASE WHEN isfinite(PE) THEN PE END AS PE, CASE WHEN isfinite(dividends) THEN dividends END AS dividends, CASE WHEN isfinite(dividendYield) THEN dividendYield END AS dividendYield, CASE WHEN isfinite(DE) THEN DE END AS DE, CASE WHEN isfinite(currentRatio) THEN currentRatio END AS currentRatio, CASE WHEN isfinite(BVPS) THEN BVPS END AS BVPS, CASE WHEN isfinite(PB) THEN PB END AS PB,
         CASE WHEN isfinite(EPS_growth) THEN EPS_growth END AS EPS_growth,
         CASE WHEN isfinite(CASE WHEN EPS_growth IS NOT NULL THEN (CASE WHEN EPS_growth = 0 THEN 0.0 ELSE PE / (EPS_growth * 100) END) WHEN F_old = 0 AND F <> 0 AND PE IS NOT NULL THEN 0.0 END) THEN CASE WHEN EPS_growth IS NOT NULL THEN (CASE WHEN EPS_growth = 0 THEN 0.0 ELSE PE / (EPS_growth * 100) END) WHEN F_old = 0 AND F <> 0 AND PE IS NOT NULL THEN 0.0 END END AS PEG
  FROM grown
)
SELECT * FROM final
)
SELECT symbol, date, EPS, EPS_growth FROM wide WHERE period_type = 'yearly'
