-- uses: sheet_headers
SELECT sheet_no, source_sheet,
       list_filter(wanted, lambda title: title NOT IN names) AS missing_columns,
       list_filter(names, lambda title, i: title NOT IN wanted OR title IN names[:i - 1])
           AS extra_columns,
       list_sort(names) = list_sort(wanted) AS accepted
FROM (
    SELECT *, split('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country',
                    ',') AS wanted
    FROM sheet_headers
)
