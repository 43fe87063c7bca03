-- Fiscal 2025 budget against actual ledger amounts per subsidiary, account number, department and month.
WITH long AS (
    SELECT subsidiary, account_number, department,
           make_date(CAST(substr(period, 3, 4) AS INTEGER), CAST(substr(period, 8, 2) AS INTEGER), 1) AS month,
           amount
    FROM budget_plan UNPIVOT INCLUDE NULLS (amount FOR period IN (m_2024_07, m_2024_08, m_2024_09, m_2024_10, m_2024_11, m_2024_12, m_2025_01, m_2025_02, m_2025_03, m_2025_04, m_2025_05, m_2025_06))
), plan AS (
    SELECT subsidiary, account_number, department, month, sum(amount) AS budget FROM long GROUP BY ALL
), actual AS (
    SELECT subsidiary, split_part(account, ' ', 1) AS account_number,
           coalesce(department, '- No Department -') AS department,
           date_trunc('month', posting_date)::DATE AS month, sum(amount) AS actual
    FROM ledger_entries
    WHERE posting_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' AND subsidiary IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(p.subsidiary, a.subsidiary) AS subsidiary,
       coalesce(p.account_number, a.account_number) AS account_number,
       coalesce(p.department, a.department) AS department,
       coalesce(p.month, a.month) AS month,
       p.budget, a.actual, a.actual - p.budget AS variance,
       CASE WHEN p.budget = 0 THEN NULL ELSE CAST(a.actual - p.budget AS DOUBLE) / CAST(p.budget AS DOUBLE) END AS variance_pct
FROM plan p
FULL OUTER JOIN actual a
  ON p.subsidiary = a.subsidiary AND p.account_number = a.account_number
 AND p.department = a.department AND p.month = a.month
