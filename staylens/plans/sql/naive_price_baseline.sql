-- Errors in price units of predicting the median log price for every listing.
WITH {master}, {features}, med AS (SELECT median(label) AS m, count(*) AS n FROM features),
err AS (SELECT exp(label) - 1 AS actual, (exp(label) - 1) - (exp(m) - 1) AS e FROM features, med)
SELECT (SELECT n FROM med) AS n_rows, (SELECT m FROM med) AS median_label, avg(abs(e)) AS mae,
       median(abs(e)) AS median_ae, sqrt(avg(e * e)) AS rmse, 100 * avg(abs(e) / actual) AS mape
FROM err
