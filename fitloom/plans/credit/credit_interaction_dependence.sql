-- The scorecard's mean probability on a grid of income and years employed.
WITH complete AS (
    SELECT * FROM credit_applications
    WHERE applicant_group + children + income + owns_car + owns_home + years_employed + open_loans
          IS NOT NULL
), ninths AS (
    SELECT quantile_cont(income, [i / 9 FOR i IN range(10)]) AS incomes,
           quantile_cont(years_employed, [i / 9 FOR i IN range(10)]) AS years
    FROM complete
), grid AS (
    SELECT i::INTEGER AS income_index, j::INTEGER AS years_index, incomes[i + 1] AS income,
           years[j + 1] AS years_employed
    FROM ninths, range(10) first_axis(i), range(10) second_axis(j)
)
SELECT grid.*,
       avg(1 / (1 + exp(least(700, -(
           -6 + 1.5 * applicant_group - 0.1 * children + 0.00008 * grid.income + 0.5 * owns_car
           + owns_home + 0.05 * grid.years_employed - 0.3 * open_loans))))) AS mean_probability
FROM grid, complete GROUP BY ALL
