-- Wide fiscal 2025 budget to one row per budget line and month, NULL cells kept.
SELECT account_type, account_number, account_name, subsidiary, department,
       make_date(CAST(substr(period, 3, 4) AS INTEGER), CAST(substr(period, 8, 2) AS INTEGER), 1) AS month,
       amount
FROM budget_plan UNPIVOT INCLUDE NULLS (amount FOR period IN (m_2024_07, m_2024_08, m_2024_09, m_2024_10, m_2024_11, m_2024_12, m_2025_01, m_2025_02, m_2025_03, m_2025_04, m_2025_05, m_2025_06))
