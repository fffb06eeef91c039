"""Statistical models fitted to the reports: imputation, forecasting, clustering and regression."""
