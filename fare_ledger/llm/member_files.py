"""Files of separately compressed gzip members, which tasks write and read by byte range."""

import hashlib
import uuid
import zlib

from fare_ledger.session import register_pickle_by_value
from fare_ledger.sources.task_files import open_folder

register_pickle_by_value(__name__)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_BUFFER_BYTES = 2**20


class MemberWriter:
    """A file that is hidden until it is complete, and is then named after its content.

    A task that is lost leaves nothing visible. One that runs twice must add the same members
    in the same order, and then writes the same file again.
    """

    def __init__(self, folder_uri: str):
        self.size = 0
        self._system, self._folder = open_folder(folder_uri)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(self._draft, None, _BUFFER_BYTES)
        self._digest = hashlib.sha256()

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a member, and return its offset and length in the file."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, extension: str) -> str:
        """Close the file, move it into place and return its name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + extension
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


class MemberReader:
    """Range reads in a folder, keeping the last file open."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = open_folder(folder_uri)
        self._name = self._file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """One member's content. A damaged member fails its checksum and raises ``zlib.error``."""
        if name != self._name:
            self.close()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
