-- The feed with integers and integer arrays as text.
SELECT CAST(id AS VARCHAR) AS id, business_name, industry_code, legal_status, address1, address2,
       address3, address4, address5, post_code, trading_status, turnover, employment_bands,
       CAST(uprn AS VARCHAR) AS uprn, company_no, paye_refs, CAST(vat_refs AS VARCHAR[]) AS vat_refs
FROM unit_feed
