-- uses: parsed_periods
SELECT *, strftime(month, '%Y-%m') AS month_label FROM parsed_periods
