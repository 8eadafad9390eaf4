WITH ${parsed_files},
bound AS (
    SELECT download_id, file_name, line_no, [
        if(cell IN ${missing_tokens}, NULL, cell)
        FOR cell IN [cells[list_position(names, n)] FOR n IN ${required_names}]
    ] AS c
    FROM records
    WHERE good
)
SELECT
    download_id, file_name, line_no,
    c[1] AS customerid, c[2] AS gender, c[3] AS seniorcitizen, c[4] AS partner, c[5] AS dependents, c[6] AS tenure,
    c[7] AS phoneservice, c[8] AS multiplelines, c[9] AS internetservice, c[10] AS onlinesecurity,
    c[11] AS onlinebackup, c[12] AS deviceprotection, c[13] AS techsupport, c[14] AS streamingtv,
    c[15] AS streamingmovies, c[16] AS contract, c[17] AS paperlessbilling, c[18] AS paymentmethod,
    c[19] AS monthlycharges, c[20] AS totalcharges, c[21] AS churn
FROM bound
