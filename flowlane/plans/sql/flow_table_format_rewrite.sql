-- A copy in another file format holds exactly the rows of the flow table.
SELECT * FROM flow_records
