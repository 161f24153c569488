"""City open-data portal: catalog, dataset records and Wi-Fi by street."""
