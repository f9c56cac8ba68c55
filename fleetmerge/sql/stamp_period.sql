-- Each Word template's period (today) and the whole-run period tokens it fills.
with catalog as (
  select distinct file_name from template_files
  where lower(file_name) like '%.docx' and not starts_with(file_name, '~$')
), runs as (
  select distinct file_name, block_no, run_no, region, text from template_runs
), filled as (
  select file_name,
         sum((length(text) - length(replace(text, '<collect_date>', ''))) // length('<collect_date>')) as replaced
  from runs where region in ('body', 'table', 'footer') group by file_name
)
select c.file_name, strftime(current_date, '%m.%Y') as period, cast(coalesce(f.replaced, 0) as bigint) as replaced
from catalog c left join filled f using (file_name)
