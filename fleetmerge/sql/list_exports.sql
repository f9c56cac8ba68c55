-- CSV exports lying directly inside an instance folder.
select distinct split_part(path, '/', 1) as instance, split_part(path, '/', 2) as file_name, path
from export_files
where len(string_split(path, '/')) = 2
  and split_part(path, '/', 1) <> ''
  and ends_with(split_part(path, '/', 2), '.csv')
