-- Template runs with the period token (today) filled in body, table and footer runs.
with catalog as (
  select distinct file_name from template_files
  where lower(file_name) like '%.docx' and not starts_with(file_name, '~$')
)
select file_name, block_no, run_no, region,
       case when region in ('body', 'table', 'footer')
            then replace(text, '<collect_date>', strftime(current_date, '%m.%Y')) else text end as text
from (select distinct file_name, block_no, run_no, region, text from template_runs)
where file_name in (select file_name from catalog)
