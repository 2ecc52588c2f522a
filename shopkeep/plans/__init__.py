"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``.

* ``sales``       the five retail figures and the sales report
* ``invoices``    line checks, typed lines, quantiles, trends, merged totals
* ``customers``   recency/frequency/spend, cohorts, country history, intervals
* ``products``    returns, best sellers, prices, pairs and product groups
* ``orders``      cleaning the order export and its text landing table
* ``landing_csv`` landed CSV files, cleaned and published per file
* ``reviews``     landed JSON review files and review analytics
* ``reports``     report records and figures from PDF page text
* ``landing``     folder discovery, whole-folder and resumable ingestion
* ``loads``       typed, document and raw table loads
* ``learning``    segments, sentiment, forecast and recommendations
"""
